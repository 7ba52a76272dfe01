"""Append-only winner logs written from ``foreachBatch`` and folded on read.

Why a log and not an in-place rewrite: Parquet has no row-level update, and
rewriting the table each micro-batch would cost a full table write per batch.
Instead each batch appends one pre-aggregated row per key it touched, in a
folder partitioned by ``batch_id``, through Spark's file commit protocol (a
failed write leaves only uncommitted temporary files, which readers skip).

Exactly-once without deleting anything: after a restart Spark re-runs an
unfinished batch with the same offsets, so the rows it appends again are
identical to the first attempt. Readers therefore fold per (key, batch_id)
with ``max`` first -- copies collapse -- and only then across batches.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def landing_path(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file source takes a folder, whose new files are new deliveries, or a
    glob; as a glob, a single Parquet file works too, in any file system.
    """
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, glob.escape(tail[:-1]) + f"[{tail[-1]}]")


def read_landing(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over Parquet deliveries landing under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path(path))


def append_batch(rows: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append one micro-batch's rows to the log, tagged with its batch id."""
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy(BATCH_COLUMN).parquet(log_dir))


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(log_dir)


def start(stream: DataFrame, write_batch, checkpoint_dir: str, name: str | None = None,
          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``write_batch(batch_df, batch_id)`` as the sink.

    ``available_now`` processes everything present and stops (catch-up or
    scheduled runs); otherwise the query keeps running, triggered every
    ``processing_time`` when given.
    """
    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
