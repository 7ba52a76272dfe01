"""Forecasters fitted anew for several horizons, to see whether longer ones are easier.

The four baselines forecast the next h-day return from past h-day returns. The
sequence model is a ridge regression on the latest daily returns, one per
instrument and horizon. Its training rows end h days before the validation rows
begin, so no target reaches into another split. All regressions come from one grouped
pass over the rows, which sums the products that the normal equations need;
only these sums, a few numbers per instrument and horizon, are solved in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import series_window
from tidemark.operators import align, forecast, metrics
from tidemark.operators.split import chronological_split
from tidemark.plans import profiles
from tidemark.plans.forecasting import _PAIR_METRICS_SQL
from tidemark.session import run_folder
from tidemark.sources import tables

KEY = ["ticker", "horizon"]
#: Regressors of the sequence model: a constant, single past returns, and means of several.
LAGS = (0, 1, 2)
MEANS = (5, 20)
RIDGE = 0.01


def horizon_rows(spark: SparkSession, root: str) -> DataFrame:
    """ticker, horizon, bar_date, feature, target and split of every bar and horizon."""
    rows = profiles.horizon_targets(spark, root).withColumnRenamed("h", "horizon")
    return chronological_split(rows, KEY, "bar_date")


def _regressors(spark: SparkSession, root: str) -> DataFrame:
    """ticker, bar_date and x, the regressors as of that day; missing returns count as 0."""
    w = series_window("ticker", "bar_date")
    ret = F.coalesce("ret", F.lit(0.0))
    past = [F.coalesce(F.lag("ret", k).over(w), F.lit(0.0)) for k in LAGS]
    means = [F.avg(ret).over(w.rowsBetween(1 - k, 0)) for k in MEANS]
    return profiles.ticker_returns(spark, root).select(
        "ticker", "bar_date", F.array(F.lit(1.0), *past, *means).alias("x"))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for sums in batches:
        weights = []
        for products, moments in zip(sums["xx"], sums["xy"]):
            size = len(moments)
            matrix = np.array(products, dtype=float).reshape(size, size)
            shrink = RIDGE * np.diag(matrix).copy()
            shrink[0] = 0.0
            weights.append(np.linalg.lstsq(matrix + np.diag(shrink), np.array(moments, dtype=float),
                                           rcond=None)[0])
        yield sums[KEY].assign(weights=weights)


def sequence_forecasts(rows: DataFrame, regressors: DataFrame) -> DataFrame:
    """Val and test forecasts of the regression, where an instrument has training rows."""
    size = 1 + len(LAGS) + len(MEANS)
    x = [F.col("x")[i] for i in range(size)]
    by_day = Window.partitionBy(*KEY).orderBy("bar_date")
    train_rows = F.count_if(F.col("split") == "train").over(Window.partitionBy(*KEY))
    known = (rows.withColumn("ends", F.row_number().over(by_day) + F.col("horizon"))
             .withColumn("last", train_rows).join(regressors, ["ticker", "bar_date"]))
    train = known.filter("ends <= last and feature is not null and target is not null")
    sums = train.groupBy(*KEY).agg(
        F.array(*(F.sum(a * b) for a in x for b in x)).alias("xx"),
        F.array(*(F.sum(a * F.col("target")) for a in x)).alias("xy"))
    weights = sums.mapInPandas(_solve, "ticker string, horizon int, weights array<double>")
    forecasts = sum((F.col("weights")[i] * x[i] for i in range(1, size)), F.col("weights")[0])
    return known.filter("split <> 'train'").join(weights, KEY).select(
        *KEY, "bar_date", "split", F.lit("sequence").alias("model"), F.col("target").alias("y_true"),
        forecasts.alias("y_pred"))


def horizon_refit_study(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Held-out metrics per instrument, horizon, model and split.

    Writes ``forecasts`` of every horizon and ``by_horizon``, directional accuracy
    per split and model with the horizons side by side, under ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "horizon_study")
    rows = horizon_rows(spark, root)
    columns = [*KEY, "bar_date", "split", "model", "y_true", "y_pred"]
    baselines = forecast.baseline_forecasts(rows, KEY, "bar_date", "feature", "target", carry=["split"])
    found = baselines.filter("split <> 'train'").select(*columns).unionByName(
        sequence_forecasts(rows, _regressors(spark, root)))
    found.write.partitionBy("horizon").parquet(f"{out_dir}/forecasts")
    pairs = align.deal_series(metrics.complete_pairs(spark.read.parquet(f"{out_dir}/forecasts")),
                              tables.read_instruments(spark, root), "ticker")
    accuracy = metrics.direction_aggregates(F.col("y_true"), F.col("y_pred"))["dir_acc"]
    (pairs.groupBy("split", "model").pivot("horizon", list(profiles.HORIZONS)).agg(accuracy)
     .write.parquet(f"{out_dir}/by_horizon"))
    scored = metrics.forecast_metrics(pairs, [*KEY, "model", "split"])
    return scored.select("ticker", "horizon", "model", "split",
                         *(x for x in scored.columns if x not in (*KEY, "model", "split")))


# ---------------------------------------------------------------- SQL checks

_GROUP = "PARTITION BY ticker, horizon, model, split"

# The four baselines' metrics; the regression is left out.
HORIZON_BASELINES_SQL = f"""
WITH t AS (SELECT ticker, h AS horizon, bar_date, feature, target,
             row_number() OVER w AS i, count(*) OVER (PARTITION BY ticker, h) AS cnt,
             lag(feature, 4) OVER w AS seasonal, avg(feature) OVER w AS drift,
             CASE WHEN count(feature) OVER w20 = 20 THEN avg(feature) OVER w20 END AS moving_average
           FROM ({profiles.HORIZON_TARGETS_SQL})
           WINDOW w AS (PARTITION BY ticker, h ORDER BY bar_date),
                  w20 AS (PARTITION BY ticker, h ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
s AS (SELECT *, CASE WHEN i <= floor(cnt * 0.7::DOUBLE) + floor(cnt * 0.15::DOUBLE) THEN 'val' ELSE 'test' END AS split
      FROM t WHERE i > floor(cnt * 0.7::DOUBLE)),
p AS (SELECT ticker, horizon, split, target AS y_true, unnest(['naive', 'seasonal', 'drift', 'moving_average']) AS model,
             unnest([feature, seasonal, drift, moving_average]) AS y_pred FROM s),
r AS (SELECT *, rank() OVER ({_GROUP} ORDER BY y_true)
                  + (count(*) OVER ({_GROUP}, y_true) - 1) / 2.0 AS rt,
             rank() OVER ({_GROUP} ORDER BY y_pred)
                  + (count(*) OVER ({_GROUP}, y_pred) - 1) / 2.0 AS rp
      FROM p WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)
SELECT ticker, horizon, model, split, {_PAIR_METRICS_SQL}
FROM r GROUP BY ticker, horizon, model, split
"""
