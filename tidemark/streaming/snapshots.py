"""Snapshots of a table kept as append-only logs, so that reads stay short.

Every batch of a stream adds a folder to the logs. A compaction folds the
snapshot before and all finished batches into a new snapshot, and then
appends one row to the list of snapshots. That row is the switch: without it
readers keep to the old snapshot and logs, so a compaction that stops halfway
changes nothing and can simply run again. From the switch on, batches are
written to a new folder of logs. Readers take the newest snapshot, the
batches after it from the folder it was made from, and the new folder.

The newest batch is never folded: if it broke off between two of its logs,
the stream writes it again after a restart. Nothing is deleted here; folders
older than the one before the newest snapshot are no longer read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming import log

LIST = "snapshots"


@dataclass
class Snapshot:
    """The newest snapshot: its number, its last batch and its folder; none yet if 0."""

    number: int = 0
    last_batch: int = -1
    folder: str = ""


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return log.read_log(spark, path)
    except AnalysisException:  # nothing has been written there yet
        return None


def newest(spark: SparkSession, table_dir: str) -> Snapshot:
    found = _read(spark, os.path.join(table_dir, LIST))
    row = found.orderBy(F.desc("number"), F.desc("last_batch"), "folder").first() if found else None
    return Snapshot(**row.asDict()) if row else Snapshot()


def log_dir(table_dir: str, name: str, number: int) -> str:
    """The folder of a log's batches written after snapshot ``number``."""
    return os.path.join(table_dir, f"after-{number}", name) if number else os.path.join(table_dir, name)


def _later_batches(spark: SparkSession, table_dir: str, name: str, snapshot: Snapshot) -> DataFrame | None:
    numbers = sorted({max(0, snapshot.number - 1), snapshot.number})
    found = [part for part in (_read(spark, log_dir(table_dir, name, i)) for i in numbers) if part]
    if not found:
        return None
    rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return rows.where(F.col(log.BATCH_COLUMN) > snapshot.last_batch)


def read(spark: SparkSession, table_dir: str, name: str) -> DataFrame | None:
    """All rows of a log that still count, from the newest snapshot on; none if never written."""
    snapshot = newest(spark, table_dir)
    later = _later_batches(spark, table_dir, name, snapshot)
    later = later.drop(log.BATCH_COLUMN) if later else None
    before = _read(spark, os.path.join(snapshot.folder, name)) if snapshot.number else None
    return before.unionByName(later) if before and later else before or later


def compact(spark: SparkSession, table_dir: str,
            folds: dict[str, Callable[[DataFrame], DataFrame]]) -> Snapshot:
    """Fold every log by its function into a new snapshot, and switch readers to it.

    One compaction of a table runs at a time; the stream may go on meanwhile.
    """
    snapshot = newest(spark, table_dir)
    later = {name: _later_batches(spark, table_dir, name, snapshot) for name in folds}
    ends = [rows.agg(F.max(log.BATCH_COLUMN)).first()[0] for rows in later.values() if rows]
    last = max((end for end in ends if end is not None), default=0) - 1
    if last <= snapshot.last_batch:
        return snapshot
    folder = os.path.join(table_dir, f"snapshot-{uuid.uuid4().hex[:12]}")
    for name, fold in folds.items():
        parts = [_read(spark, os.path.join(snapshot.folder, name)) if snapshot.number else None,
                 later[name].where(F.col(log.BATCH_COLUMN) <= last).drop(log.BATCH_COLUMN)
                 if later[name] else None]
        parts = [part for part in parts if part]
        if parts:
            rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            fold(rows).write.parquet(os.path.join(folder, name))
    new = Snapshot(snapshot.number + 1, last, folder)
    (spark.createDataFrame([(new.number, new.last_batch, new.folder)],
                           "number int, last_batch long, folder string")
     .coalesce(1).write.mode("append").parquet(os.path.join(table_dir, LIST)))
    return new
