"""Keep the merged forecast table current as forecast rows stream in.

Each micro-batch reduces its rows to one partial row per forecast key: the
batch's winner (latest ``created_at``, ties to the larger ``forecast_id``)
and the number of rows it saw. Reading first collapses repeats of the same
batch (a batch re-run after a restart appends identical rows), then takes
the overall winner and sums the counts across batches. The result equals
merging all forecasts at once, for any batch cuts and across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.forecasts import FORECAST_KEY
from tidemark.streaming import log

PARTIALS = "partials"
CHECKPOINT = "_checkpoint"


def partial_merge(rows: DataFrame) -> DataFrame:
    """One partial row per key of ``rows``: winner with its order, and the count."""
    w = F.max_by(F.struct(F.col("created_at"), F.col("forecast_id"), "y_pred", "quantiles",
                          "run_id"),
                 F.struct("created_at", "forecast_id"))
    return rows.groupBy(*FORECAST_KEY).agg(w.alias("w"), F.count(F.lit(1)).alias("n"))


def start_forecast_merge(forecast_rows: DataFrame, table_dir: str,
                         checkpoint_dir: str | None = None, available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start merging a streaming DataFrame of forecast rows into ``table_dir``."""
    checkpoint_dir = checkpoint_dir or os.path.join(table_dir, CHECKPOINT)
    partial_dir = os.path.join(table_dir, PARTIALS)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append_batch(partial_merge(batch), partial_dir, batch_id)

    return log.start(forecast_rows, write, checkpoint_dir, available_now=available_now,
                     processing_time=processing_time)


def current_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged forecast table as of the last committed batch."""
    partial = log.read_log(spark, os.path.join(table_dir, PARTIALS))
    per_batch = (partial.groupBy(*FORECAST_KEY, log.BATCH_COLUMN)
                 .agg(F.max_by("w", F.struct("w.created_at", "w.forecast_id")).alias("w"),
                      F.max("n").alias("n")))
    merged = (per_batch.groupBy(*FORECAST_KEY)
              .agg(F.max_by("w", F.struct("w.created_at", "w.forecast_id")).alias("w"),
                   F.sum("n").alias("n_runs")))
    return merged.select(*FORECAST_KEY, "w.y_pred", "w.quantiles", "w.run_id",
                         "w.created_at", "n_runs")
