"""Stored crash-detector outputs and the labels that follow from the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import regime_label, series_window

# Detectors in their preference order when everything else ties.
DETECTOR_ORDER = ("calibrated_multiclass", "cost_weighted", "binary_reframe")


def next_returns(bars: DataFrame) -> DataFrame:
    """(ticker, bar_date, next_ret): log return to the ticker's next curated bar."""
    w = series_window("ticker", "bar_date")
    return bars.select("ticker", "bar_date",
                       F.ln(F.lead("close").over(w) / F.col("close")).alias("next_ret"))


def label_scores(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Each score once (exact re-sends collapse on score_id) with its outcome.

    next_ret is the return from score_date to the ticker's next bar; label
    is its regime and is_crash the 0/1 crash flag; both null without a bar.
    """
    once = scores.dropDuplicates(["score_id"])
    nxt = next_returns(bars).withColumnRenamed("bar_date", "score_date")
    labelled = once.join(nxt, ["ticker", "score_date"], "left")
    label = regime_label(F.col("next_ret"))
    return labelled.select(
        "score_id", "detector", "ticker", "score_date", "split", "crash_score", "class_probs",
        "next_ret", label.alias("label"),
        F.when(label.isNotNull(), (label == "crash").cast("int")).alias("is_crash"))


def detector_rank(detector) -> F.Column:
    return F.array_position(F.array(*[F.lit(d) for d in DETECTOR_ORDER]), detector)
