import pytest

from tidemark.plans import regimes as rg
from tests.oracle import assert_same

CASES = [
    ("regime_table", rg.REGIME_FEATURE_TABLE_SQL, ["universe_id", "bar_date"]),
    ("missing_audit", rg.MISSING_AUDIT_SQL, ["universe_id", "column"]),
    ("missing_by_year", rg.MISSING_BY_YEAR_SQL, ["universe_id", "year", "column"]),
    ("class_distribution", rg.CLASS_DISTRIBUTION_SQL, ["universe_id", "regime"]),
    ("split_class_balance", rg.SPLIT_CLASS_BALANCE_SQL, ["universe_id", "split", "regime"]),
    ("class_box_stats", rg.CLASS_BOX_STATS_SQL, ["universe_id", "regime", "feature"]),
    ("class_profile", rg.CLASS_PROFILE_SQL, ["universe_id", "feature", "regime"]),
    ("yearly_crash_rate", rg.YEARLY_CRASH_RATE_SQL, ["universe_id", "year"]),
    ("regime_events", rg.REGIME_EVENTS_SQL, ["universe_id", "bar_date"]),
    ("missing_indicators", rg.MISSING_INDICATORS_SQL, ["universe_id", "bar_date"]),
    ("correlation_matrix", rg.CORRELATION_MATRIX_SQL, ["universe_id", "a", "b"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_regime_jobs_match_sql(spark, odd, name, sql, key):
    assert assert_same(getattr(rg, name)(spark, odd), sql, odd, key) > 0


def test_regime_feature_table_writes_three_tables(spark, sf001):
    out = rg.regime_feature_table(spark, sf001)
    assert_same(out, rg.REGIME_FEATURE_TABLE_SQL, sf001, ["universe_id", "bar_date"])


def test_fill_both_ways_example(spark):
    import datetime as dt
    from tidemark.operators.align import fill_both_ways
    vals = [None, 1.0, None, None, 7.0, None]
    rows = [(1, dt.date(2020, 1, 1 + i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "universe_id bigint, bar_date date, x double")
    got = [r.x for r in fill_both_ways(df, ["universe_id"], "bar_date", ["x"])
           .orderBy("bar_date").collect()]
    assert got == [1.0, 1.0, 1.0, 1.0, 7.0, 7.0]


def test_regime_label_edges(spark):
    from pyspark.sql import functions as F
    from tidemark.functions.columns import regime_label
    df = spark.createDataFrame([(-0.02,), (-0.0199,), (-0.005,), (0.005,), (0.0051,), (None,)],
                               "r double")
    got = [r.l for r in df.select(regime_label(F.col("r")).alias("l")).collect()]
    assert got == ["crash", "correction", "correction", "normal", "rally", None]
