"""Universe tables reach their windows in tasks of few series, however many there are."""

from datetime import date

from pyspark.sql import functions as F

from tidemark.operators import align
from tidemark.plans import forecasting as fc

N = 60


def test_tasks_hold_few_whole_universes(spark):
    days = [date(2024, 1, d) for d in (2, 3, 4)]
    tickers = [f"T{i}" for i in range(N)]
    bars = spark.createDataFrame([(t, d, 10.0) for t in [*tickers, *align.REGIME_COVARIATES.values()] for d in days],
                                 "ticker string, bar_date date, close double")
    universes = spark.createDataFrame(
        [(i, kind, "target", t, days[0], None) for i, t in enumerate(tickers) for kind in ("regime", "forecast")],
        "universe_id long, kind string, role string, ticker string, start_date date, end_date date")
    for prices in (align.regime_prices(bars, universes, days[-1]), align.forecast_prices(bars, universes)):
        found = prices.withColumn("task", F.spark_partition_id()).toPandas()
        assert len(found) == N * len(days)
        assert (found.groupby("universe_id")["task"].nunique() == 1).all()
        assert found.groupby("task")["universe_id"].nunique().max() <= 3 * align.SERIES_PER_TASK


def test_windows_are_built_after_the_last_sort(spark, odd):
    plan = fc.sequence_windows(spark, odd, 5)._jdf.queryExecution().optimizedPlan().toString()
    # The plan's top lines come last: no window function may sort or shuffle rows that carry a window.
    operators = [line for line in plan.splitlines() if "Window [" in line]
    assert "collect_list" in operators[0]
