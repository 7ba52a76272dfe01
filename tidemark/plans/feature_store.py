"""The stored forecasting table, kept current as bars arrive late or are corrected.

A table folder holds one ``refresh=N`` part per refresh, with all rows of the
universes that changed in it; readers take each universe's latest part. No
stored file is ever rewritten or removed, so a refresh that fails leaves the
table as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import align
from tidemark.operators.split import chronological_split
from tidemark.session import run_folder
from tidemark.sources import bars as bar_source
from tidemark.sources import tables

ROW = ["universe_id", "bar_date"]
VALUES = [*align.FORECAST_FEATURE_COLUMNS, "target"]
TOLERANCE = 1e-9


def _feature_rows(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    bars = bar_source.curate_bars(feed, tables.read_instruments(spark, root),
                                  tables.read_trading_days(spark, root))
    prices = align.forecast_prices(bars, tables.read_universes(spark, root))
    return chronological_split(align.forecast_features(prices), ["universe_id"],
                               "bar_date").select(*ROW, *VALUES, "split")


def _write_part(rows: DataFrame, table_dir: str, number: int) -> None:
    # A failed attempt may have left an empty folder; appending continues in it.
    rows.write.mode("append").parquet(os.path.join(table_dir, f"refresh={number}"))


def create_feature_table(spark: SparkSession, root: str, feed: DataFrame, table_dir: str) -> None:
    """Store the forecasting table of the deliveries in ``feed`` in a new folder."""
    _write_part(_feature_rows(spark, root, feed), table_dir, 0)


def current_feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored rows of every universe's latest refresh."""
    stored = spark.read.parquet(table_dir)
    latest = stored.groupBy("universe_id").agg(F.max("refresh").alias("refresh"))
    return (stored.join(latest, ["universe_id", "refresh"]).filter(F.col("bar_date").isNotNull())
            .drop("refresh"))


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    a = old.select(*ROW, F.struct(*VALUES).alias("old"))
    b = new.select(*ROW, F.struct(*VALUES).alias("new"))
    differs = F.greatest(*[F.abs(F.col(f"old.{c}") - F.col(f"new.{c}")) for c in VALUES])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(differs > TOLERANCE, "changed"))
    return a.join(b, ROW, "full").select(
        *ROW, change.alias("change"), F.col("old.target").alias("old_target"),
        F.col("new.target").alias("new_target")).filter(F.col("change").isNotNull())


def refresh_feature_table(spark: SparkSession, root: str, feed: DataFrame,
                          table_dir: str) -> DataFrame:
    """Make the stored table equal to that of all deliveries in ``feed``.

    Returns one row per universe and day that was added, removed or changed.
    Every universe is compared, as a late bar of the shared bond fund or
    yield index touches them all; only those with a change are written, with
    their splits. A universe that lost all its rows is stored as one row
    without a date.
    """
    folder = run_folder(spark, "feature_refresh")
    _feature_rows(spark, root, feed).write.parquet(f"{folder}/rows")
    new = spark.read.parquet(f"{folder}/rows")
    _changes(current_feature_table(spark, table_dir), new).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    if not changes.isEmpty():
        last = spark.read.parquet(table_dir).agg(F.max("refresh")).first()[0]
        touched = changes.select("universe_id").distinct()
        _write_part(touched.join(new, "universe_id", "left"), table_dir,
                    0 if last is None else last + 1)
    return changes
