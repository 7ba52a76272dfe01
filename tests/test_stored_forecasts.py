import pytest

from tidemark.plans import stored_forecasts as sf
from tests.oracle import assert_same

CASES = [
    ("merge_forecast_runs", sf.MERGE_FORECAST_RUNS_SQL,
     ["model", "ticker", "origin_date", "horizon"]),
    ("model_forecast_metrics", sf.MODEL_FORECAST_METRICS_SQL, ["model", "ticker", "horizon"]),
    ("coverage_curve", sf.COVERAGE_CURVE_SQL, ["model", "ticker", "horizon", "point"]),
    ("forecast_pnl_summary", sf.FORECAST_PNL_SUMMARY_SQL, ["model", "ticker"]),
    ("equity_curves", sf.EQUITY_CURVES_SQL, ["model", "ticker", "origin_date"]),
    ("horizon_comparison", sf.HORIZON_COMPARISON_SQL, ["model"]),
    ("model_leaderboard", sf.MODEL_LEADERBOARD_SQL, ["model"]),
    ("quantile_point_forecast", sf.QUANTILE_POINT_FORECAST_SQL,
     ["model", "ticker", "origin_date", "horizon"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_stored_forecast_jobs_match_sql(spark, odd, name, sql, key):
    assert assert_same(getattr(sf, name)(spark, odd), sql, odd, key) > 0


def test_constant_forecast_has_null_ic(spark):
    from tidemark.operators import metrics
    df = spark.createDataFrame([("m", 0.01, 0.5), ("m", -0.02, 0.5), ("m", 0.03, 0.5)],
                               "model string, y_true double, y_pred double")
    assert metrics.forecast_metrics(df, ["model"]).first().ic_pearson is None
