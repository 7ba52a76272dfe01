import pytest

from tidemark.plans import forecasting as fc
from tests.oracle import assert_same

CASES = [
    ("forecast_table", fc.FORECAST_FEATURE_TABLE_SQL, ["universe_id", "bar_date"]),
    ("baseline_forecasts", fc.BASELINE_FORECASTS_SQL, ["universe_id", "model", "bar_date"]),
    ("baseline_forecast_leaderboard", fc.BASELINE_FORECAST_LEADERBOARD_SQL,
     ["universe_id", "model"]),
    ("rolling_correlation", fc.ROLLING_CORRELATION_SQL, ["universe_id", "bar_date"]),
    ("pair_regression", fc.PAIR_REGRESSION_SQL, ["universe_id"]),
    ("annual_correlation", fc.ANNUAL_CORRELATION_SQL, ["universe_id", "year"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_forecast_jobs_match_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(fc, name)(spark, sf001), sql, sf001, key) > 0


def test_feature_table_written_and_complete(spark, odd):
    out = fc.forecast_feature_table(spark, odd)
    assert_same(out, fc.FORECAST_FEATURE_TABLE_SQL, odd, ["universe_id", "bar_date"])


def test_baseline_metrics_match_sql(spark, odd):
    assert_same(fc.baseline_forecast_metrics(spark, odd), fc.BASELINE_FORECAST_METRICS_SQL,
                odd, ["universe_id", "model", "split"])
