"""Keep the curated bar table current as vendor deliveries stream in.

Each micro-batch matches symbols to instruments (a stream-static join with
the small instrument master) and reduces its counted deliveries to one
partial winner per (ticker, bar_date) before writing, so the log grows with
the keys touched, not with the deliveries. Unknown symbols are appended to
a quarantine log. Reading folds the partial winners with the same ``max``
rule as the batch curation and validates the overall winner, so the table
equals curating the whole feed at once, whatever the batch cuts, the order
within a batch, repeated rows or restarts: a late delivery that wins
replaces the bar, and a winning delivery that fails validation removes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import bars as bar_source
from tidemark.streaming import log, snapshots

WINNERS = "winners"
UNKNOWN = "unknown_symbols"
CHECKPOINT = "_checkpoint"


def _batch_writer(instruments: DataFrame, table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        number = snapshots.newest(batch.sparkSession, table_dir).number
        winners_dir, unknown_dir = (snapshots.log_dir(table_dir, name, number)
                                    for name in (WINNERS, UNKNOWN))
        matched = bar_source.matched_deliveries(
            batch.filter(F.col("status").isin(*bar_source.COUNTED_STATUSES)), instruments)
        matched = matched.persist()
        try:
            log.append_batch(bar_source.delivery_winners(matched), winners_dir, batch_id)
            log.append_batch(bar_source.unknown_symbol_rows(matched), unknown_dir, batch_id)
        finally:
            matched.unpersist()

    return write


def start_bar_upsert(deliveries: DataFrame, instruments: DataFrame, table_dir: str,
                     checkpoint_dir: str | None = None, available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start merging a streaming DataFrame of bar deliveries into ``table_dir``.

    ``checkpoint_dir`` defaults to a folder inside the table; reusing it
    after a stop or crash resumes exactly where the last committed batch
    ended.
    """
    checkpoint_dir = checkpoint_dir or os.path.join(table_dir, CHECKPOINT)
    return log.start(deliveries, _batch_writer(instruments, table_dir), checkpoint_dir,
                     name=None, available_now=available_now,
                     processing_time=processing_time)


def _folded(spark: SparkSession, table_dir: str, trading_days: DataFrame) -> DataFrame:
    partial = snapshots.read(spark, table_dir, WINNERS)
    return bar_source.validate_winners(bar_source.fold_winners(partial), trading_days)


def current_bars(spark: SparkSession, table_dir: str, trading_days: DataFrame) -> DataFrame:
    """The bar table as of the last committed batch."""
    return bar_source.accepted_bars(_folded(spark, table_dir, trading_days))


def quarantine(spark: SparkSession, table_dir: str, trading_days: DataFrame) -> DataFrame:
    """Rejected winners and unknown-symbol deliveries, each once, with a reason."""
    rejected = _folded(spark, table_dir, trading_days).filter(F.col("reason").isNotNull())
    unknown = snapshots.read(spark, table_dir, UNKNOWN)
    if unknown is None:  # no unknown symbol arrived yet
        return rejected
    unknown = unknown.dropDuplicates(["bar_id"])
    return rejected.unionByName(unknown.select(*rejected.columns))


def compact_bar_table(spark: SparkSession, table_dir: str) -> snapshots.Snapshot:
    """Fold the bar table's logs into a snapshot; the table and quarantine stay the same.

    Winners are kept whether accepted or rejected, so a later delivery is
    still judged against the one that decided its bar.
    """
    return snapshots.compact(spark, table_dir, {
        WINNERS: bar_source.fold_winners, UNKNOWN: lambda rows: rows.dropDuplicates(["bar_id"])})
