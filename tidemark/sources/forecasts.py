"""Stored model forecasts: merging reruns and pairing with realised returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import series_window

FORECAST_KEY = ["model", "ticker", "origin_date", "horizon"]


def merge_runs(forecasts: DataFrame) -> DataFrame:
    """One current row per forecast key: latest created_at, ties to larger id.

    ``max_by`` is combined map-side before the shuffle, so a key rewritten
    many times costs one partial row per task, not a sorted group.
    """
    order = F.struct("created_at", "forecast_id")
    winner = F.max_by(F.struct("y_pred", "quantiles", "run_id", "created_at"), order)
    return (forecasts.groupBy(*FORECAST_KEY)
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("n_runs"))
            .select(*FORECAST_KEY, "w.y_pred", "w.quantiles", "w.run_id", "w.created_at",
                    "n_runs"))


def realised_pairs(merged: DataFrame, bars: DataFrame) -> DataFrame:
    """Attach y_true = ln(close h bars after origin / close at origin).

    The horizons present are a handful of small integers (read once); each
    becomes one ``lead`` over the ticker's bars, so the bars are read and
    shuffled once and joined to the forecasts once on (ticker, origin_date).
    Null when the origin has no bar or the series ends too soon. Keeps rows
    with a null side; callers drop incomplete pairs.
    """
    horizons = sorted(r[0] for r in merged.select("horizon").distinct().collect()
                      if r[0] is not None)
    w = series_window("ticker", "bar_date")
    ahead = bars.select(
        "ticker", F.col("bar_date").alias("origin_date"), F.col("close").alias("c0"),
        F.create_map(*[x for h in horizons
                       for x in (F.lit(h), F.lead("close", h).over(w))]).alias("ch")
        if horizons else F.create_map().alias("ch"))
    joined = merged.join(ahead, ["ticker", "origin_date"], "left")
    ch = F.element_at(F.col("ch"), F.col("horizon"))
    return joined.withColumn("y_true", F.ln(ch / F.col("c0"))).drop("c0", "ch")


def point_forecast(quantiles):
    """Median of the non-null quantile values; lower middle for an even count."""
    vals = F.array_sort(F.filter(quantiles, lambda x: x.isNotNull()))
    n = F.size(vals)
    return F.when(n > 0, F.element_at(vals, (F.floor((n - 1) / 2) + 1).cast("int")))
