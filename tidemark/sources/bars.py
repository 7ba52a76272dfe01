"""Curation of raw vendor bar deliveries into one validated bar per day.

A (symbol, bar_date) can arrive many times: intraday snapshots, finals,
late corrections, exact re-sends, from several vendors who spell tickers
differently. Curation keeps one winner per (ticker, bar_date) -- the latest
delivery, ties to the larger record id -- and then validates it. A rejected
winner leaves no bar that day; it does not fall back to an older delivery.

Scale: the winner is chosen with ``max(struct(delivered_at, bar_id, ...))``,
an aggregate Spark combines map-side before the shuffle, so a ticker holding
a large share of all deliveries never lands whole in one task. The calendar
and instrument master are dimension tables; Spark's size-checked broadcast
decides at run time whether to ship them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import tables

# Delivery statuses that can become a bar; 'provisional' snapshots never do.
COUNTED_STATUSES = ("final", "correction")

# Reasons written to the quarantine table.
REASON_UNKNOWN_SYMBOL = "unknown_symbol"
REASON_BAD_VALUE = "bad_value"
REASON_HIGH_BELOW_LOW = "high_below_low"
REASON_CLOSED_DAY = "closed_day"


def symbol_key(symbol: Column) -> Column:
    """Vendor symbol -> matching key: trimmed, upper case, no leading '^'."""
    trimmed = F.regexp_replace(symbol, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"^\^", "")


def instrument_keys(instruments: DataFrame) -> DataFrame:
    return instruments.select(
        "ticker", F.regexp_replace(F.upper("ticker"), r"^\^", "").alias("match_key"))


def _is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def bar_value(close: Column, adj_close: Column) -> Column:
    """The close if present and not NaN, else the adjusted close."""
    return F.when(close.isNotNull() & ~F.isnan(close), close).otherwise(adj_close)


def _matched_feed(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    keyed = feed.withColumn("match_key", symbol_key(F.col("symbol")))
    return keyed.join(instrument_keys(instruments), "match_key", "left")


# Fields of a delivery kept with its winning position; the first two order it.
WINNER_FIELDS = ("delivered_at", "bar_id", "value", "open", "high", "low", "volume",
                 "vendor", "symbol", "status", "file_name")


def matched_deliveries(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Deliveries with the instrument ticker they name (null when none)."""
    return _matched_feed(feed, instruments).withColumn(
        "value", bar_value(F.col("close"), F.col("adj_close")))


def delivery_winners(matched: DataFrame) -> DataFrame:
    """Winning counted delivery per (ticker, bar_date) as one struct column ``w``.

    Latest ``delivered_at``, ties to the larger ``bar_id``. ``max`` of a
    struct is associative, commutative and idempotent, so winners of any
    cut of the feed fold into the same overall winners.
    """
    counted = matched.filter(F.col("ticker").isNotNull()
                             & F.col("status").isin(*COUNTED_STATUSES))
    return (counted.groupBy("ticker", "bar_date")
            .agg(F.max(F.struct(*WINNER_FIELDS)).alias("w")))


def fold_winners(winners: DataFrame) -> DataFrame:
    """Combine partial winners (several rows per key) into one per key."""
    return winners.groupBy("ticker", "bar_date").agg(F.max("w").alias("w"))


def validate_winners(winners: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Flatten winners and add ``reason``: null for an accepted bar."""
    flat = winners.select("ticker", "bar_date", "w.*")
    open_days = (trading_days.filter(F.col("is_open"))
                 .select(F.col("day").alias("bar_date"), F.lit(True).alias("open_day")))
    judged = flat.join(open_days, "bar_date", "left")
    value = F.col("value")
    inverted = (F.col("high") < F.col("low")) & ~_is_nan(F.col("high")) & ~_is_nan(F.col("low"))
    reason = (F.when(value.isNull() | _is_nan(value) | (value <= 0), F.lit(REASON_BAD_VALUE))
              .when(F.coalesce(inverted, F.lit(False)), F.lit(REASON_HIGH_BELOW_LOW))
              .when(F.col("open_day").isNull(), F.lit(REASON_CLOSED_DAY)))
    return judged.withColumn("reason", reason).drop("open_day")


def unknown_symbol_rows(matched: DataFrame) -> DataFrame:
    """Counted deliveries naming no instrument, each once, in the judged layout."""
    return (matched.filter(F.col("ticker").isNull() & F.col("status").isin(*COUNTED_STATUSES))
            .dropDuplicates(["bar_id"])
            .select("ticker", "bar_date", *WINNER_FIELDS,
                    F.lit(REASON_UNKNOWN_SYMBOL).alias("reason")))


def judge_deliveries(feed: DataFrame, instruments: DataFrame,
                     trading_days: DataFrame) -> DataFrame:
    """Winning delivery of every (ticker, bar_date) with a rejection reason.

    ``reason`` is null for accepted bars. Deliveries whose symbol names no
    instrument are included with reason ``unknown_symbol``.
    """
    matched = matched_deliveries(feed, instruments)
    judged = validate_winners(delivery_winners(matched), trading_days)
    return judged.unionByName(unknown_symbol_rows(matched))


def accepted_bars(judged: DataFrame) -> DataFrame:
    """Accepted rows of :func:`judge_deliveries` in the curated bar layout."""
    return (judged.filter(F.col("reason").isNull())
            .select("ticker", "bar_date", F.col("value").alias("close"), "open", "high",
                    "low", "volume", "vendor", "delivered_at"))


def curate_bars(feed: DataFrame, instruments: DataFrame,
                trading_days: DataFrame) -> DataFrame:
    """One validated bar per (ticker, bar_date); lazily planned."""
    return accepted_bars(judge_deliveries(feed, instruments, trading_days))


def curated_bars(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars of the tables under ``root``, the base of most jobs."""
    feed = tables.read_bar_feed(spark, root)
    feed = feed.filter(F.col("status").isin(*COUNTED_STATUSES))
    judged = judge_deliveries(feed, tables.read_instruments(spark, root),
                              tables.read_trading_days(spark, root))
    return accepted_bars(judged)


def instruments_without_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    return instruments.select("ticker").join(bars.select("ticker").distinct(), "ticker",
                                             "left_anti")


def write_curated_bars(spark: SparkSession, feed: DataFrame, instruments: DataFrame,
                       trading_days: DataFrame, out_dir: str,
                       require_all_instruments: bool = True) -> tuple[str, str]:
    """Write the curated bars and the quarantine, in one pass over the feed.

    Accepted and rejected rows go to one dataset partitioned by outcome, so
    the feed is scanned and shuffled once; the two partitions are then the
    curated table and the quarantine. Raises if an instrument ends with no
    bars and ``require_all_instruments`` is set. Returns the two paths.
    """
    judged = judge_deliveries(feed, instruments, trading_days)
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    (judged.withColumn("outcome", outcome)
     .write.mode("errorifexists").partitionBy("outcome").parquet(out_dir))
    curated_path = os.path.join(out_dir, "outcome=accepted")
    quarantine_path = os.path.join(out_dir, "outcome=rejected")
    if require_all_instruments:
        written = spark.read.parquet(out_dir).filter(F.col("outcome") == "accepted")
        missing = [r.ticker for r in
                   instruments_without_bars(written, instruments).limit(20).collect()]
        if missing:
            raise ValueError(f"instruments with no curated bars: {missing}")
    return curated_path, quarantine_path
