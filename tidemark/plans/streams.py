"""Streaming jobs: the bar table and the merged forecast table kept current.

Each job streams an input table through the file source, runs until every
available delivery is merged (``availableNow``), and returns the table as
read back from its log. Called again with the same ``table_dir``, a job
resumes from its checkpoint and merges only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder
from tidemark.sources import schemas, tables
from tidemark.streaming import bars as bar_stream
from tidemark.streaming import forecasts as forecast_stream
from tidemark.streaming import log


def stream_bar_upsert(spark: SparkSession, root: str, table_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every bar delivery under ``root`` into the bar table and return it."""
    table_dir = table_dir or run_folder(spark, "bar_table")
    deliveries = log.read_landing(spark, tables.table_path(root, "bar_feed"),
                                  schemas.TABLES["bar_feed"], max_files_per_trigger)
    query = bar_stream.start_bar_upsert(deliveries, tables.read_instruments(spark, root),
                                        table_dir, available_now=True)
    query.awaitTermination()
    return bar_stream.current_bars(spark, table_dir, tables.read_trading_days(spark, root))


def stream_forecast_merge(spark: SparkSession, root: str, table_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every stored forecast row under ``root`` and return the merged table."""
    table_dir = table_dir or run_folder(spark, "forecast_table")
    rows = log.read_landing(spark, tables.table_path(root, "forecasts"),
                            schemas.TABLES["forecasts"], max_files_per_trigger)
    query = forecast_stream.start_forecast_merge(rows, table_dir, available_now=True)
    query.awaitTermination()
    return forecast_stream.current_forecasts(spark, table_dir)
