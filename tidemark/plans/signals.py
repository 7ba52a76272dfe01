"""The signal board: everything the stored models say about the next trading day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import detectors, stored_forecasts
from tidemark.plans.bars import CURATED_BARS_SQL
from tidemark.sources import bars as bar_source
from tidemark.sources import tables

AS_OF = dt.date(2026, 3, 30)


def _closes(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Close and last return of every ticker with a bar on the day."""
    day, close = F.col("bar_date"), F.col("close")
    last = (bar_source.curated_bars(spark, root).filter(day <= F.lit(as_of)).groupBy("ticker")
            .agg(F.max(F.when(day == F.lit(as_of), close)).alias("close"),
                 F.max(F.when(day < F.lit(as_of), F.struct(day, close))).alias("previous")))
    return last.filter(close.isNotNull()).select(
        "ticker", "close", F.ln(close / F.col("previous.close")).alias("last_ret"))


def _forecast_votes(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    y = F.col("y_pred")
    return (stored_forecasts.merged_forecasts(spark, root)
            .filter((F.col("origin_date") == F.lit(as_of)) & (F.col("horizon") == 1)
                    & y.isNotNull() & ~F.isnan(y))
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("n_forecasts"),
                                   F.count_if(y > 0).alias("n_long"),
                                   F.count_if(y < 0).alias("n_short"),
                                   F.avg(y).alias("mean_pred")))


def _day_scores(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    score = F.col("crash_score")
    return (tables.read_detector_scores(spark, root)
            .filter((F.col("score_date") == F.lit(as_of)) & score.isNotNull() & ~F.isnan(score))
            .groupBy("detector", "ticker").agg(F.max(score).alias("crash_score")))


def daily_signal_board(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per ticker with a bar on ``as_of``: its close, forecasts and crash alarm.

    Counts the one-day forecasts made that day by direction, and compares the
    score of the ticker's selected crash detector with its alarm threshold.
    Scores and forecasts of other days never stand in for missing ones.
    """
    winners = (detectors.select_crash_detector(spark, root).filter("winner")
               .select("ticker", "detector", "threshold"))
    alarms = winners.join(_day_scores(spark, root, as_of), ["detector", "ticker"], "left")
    board = (_closes(spark, root, as_of).join(_forecast_votes(spark, root, as_of), "ticker", "left")
             .join(alarms, "ticker", "left"))
    return board.select(
        "ticker", "close", "last_ret",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_forecasts", "n_long", "n_short")],
        "mean_pred", "detector", "threshold", "crash_score",
        (F.col("crash_score") >= F.col("threshold")).alias("crash_alarm"))


# The signal board of 2026-03-30.
DAILY_SIGNAL_BOARD_SQL = f"""
WITH b AS (SELECT ticker, bar_date, close,
                  ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY bar_date)) AS last_ret
           FROM ({CURATED_BARS_SQL})),
f AS (SELECT ticker, count(*) AS n_forecasts, count(*) FILTER (WHERE y_pred > 0) AS n_long,
             count(*) FILTER (WHERE y_pred < 0) AS n_short, avg(y_pred) AS mean_pred
      FROM ({stored_forecasts.MERGE_FORECAST_RUNS_SQL})
      WHERE origin_date = DATE '{AS_OF}' AND horizon = 1 AND y_pred IS NOT NULL
        AND NOT isnan(y_pred)
      GROUP BY ticker),
w AS (SELECT ticker, detector, threshold FROM ({detectors.SELECT_CRASH_DETECTOR_SQL}) WHERE winner),
s AS (SELECT detector, ticker, max(crash_score) AS crash_score FROM detector_scores
      WHERE score_date = DATE '{AS_OF}' AND NOT isnan(crash_score) GROUP BY ALL)
SELECT ticker, close, last_ret, coalesce(n_forecasts, 0) AS n_forecasts,
       coalesce(n_long, 0) AS n_long, coalesce(n_short, 0) AS n_short, mean_pred,
       detector, threshold, crash_score, crash_score >= threshold AS crash_alarm
FROM b LEFT JOIN f USING (ticker) LEFT JOIN w USING (ticker) LEFT JOIN s USING (detector, ticker)
WHERE bar_date = DATE '{AS_OF}'
"""
