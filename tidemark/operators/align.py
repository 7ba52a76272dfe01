"""Alignment of a universe's target with its covariates on the date axis.

A universe names one target ticker; its covariates are shared instruments
(the bond fund, the yield index, ...) that many universes reuse. Joining
every universe to the covariates' bars on ticker would make a shared ticker
a hot join key holding (universes x days) rows in one task. Instead the
covariates are pivoted once into a wide table keyed by date -- one row per
calendar day, so its size is bounded by the calendar, not by the data --
and each universe's rows look their date up in it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (first_difference, full_window, log_return,
                                        regime_label, running, series_window)

# Covariate slots of a forecast universe: slot name -> ticker.
FORECAST_COVARIATES = {"b_price": "TRSF", "y_level": "^YLDT"}

# Covariate slots of a regime universe: slot name -> ticker.
REGIME_COVARIATES = {"bond": "TRSF", "yield": "^YLDT", "vol": "^VLTY", "gold": "GLDQ",
                     "dollar": "USDQ", "oil": "OILQ"}

# Whole series per task. A series has at most one row per trading day, so this
# bounds a task's rows however many series there are.
SERIES_PER_TASK = 8


def deal_series(rows: DataFrame, series: DataFrame, key: str) -> DataFrame:
    """Deal whole series over tasks, about ``SERIES_PER_TASK`` to each.

    ``series`` names every series in its column ``key``. Windows and fits per
    series make rows many times wider or take long for each, while Spark would
    merge tasks by the bytes of the narrow rows that they start from.
    """
    count = series.select(key).distinct().count()
    return rows.repartition(max(1, math.ceil(count / SERIES_PER_TASK)), key)


def universe_targets(universes: DataFrame, kind: str) -> DataFrame:
    """(universe_id, ticker, start_date, end_date) of the target of each universe."""
    return (universes.filter((F.col("kind") == kind) & (F.col("role") == "target"))
            .select("universe_id", "ticker", "start_date", "end_date")
            .dropDuplicates(["universe_id"]))


def covariate_table(bars: DataFrame, slots: dict[str, str]) -> DataFrame:
    """Closes of the covariate tickers side by side, one row per date."""
    names = list(slots)
    tickers = [slots[n] for n in names]
    wide = (bars.filter(F.col("ticker").isin(*tickers))
            .groupBy("bar_date").pivot("ticker", tickers).agg(F.first("close")))
    return wide.select("bar_date", *[F.col(f"`{t}`").alias(n) for n, t in zip(names, tickers)])


def _in_range(date: Column) -> Column:
    return (date >= F.col("start_date")) & (
        F.col("end_date").isNull() | (date <= F.col("end_date")))


def target_bars(bars: DataFrame, targets: DataFrame, price_col: str = "t_price") -> DataFrame:
    """Target closes of every universe inside its date range."""
    return (bars.select("ticker", "bar_date", F.col("close").alias(price_col))
            .join(targets, "ticker")
            .filter(_in_range(F.col("bar_date"))))


def forecast_prices(bars: DataFrame, universes: DataFrame,
                    slots: dict[str, str] = FORECAST_COVARIATES) -> DataFrame:
    """Dates where the target and both covariates have a bar, per universe."""
    targets = universe_targets(universes, "forecast")
    cov = covariate_table(bars, slots).na.drop(subset=list(slots))
    rows = (target_bars(bars, targets)
            .join(cov, "bar_date")
            .select("universe_id", "bar_date", "t_price", *slots))
    return deal_series(rows, targets, "universe_id")


def forecast_features(prices: DataFrame) -> DataFrame:
    """The next-day return forecasting table of every universe.

    Returns, lags, trailing means and standard deviations (null until the
    window is full), annualised volatility, weekday and the next row's
    target return; rows with any null are dropped. Shifts and windows count
    rows of the universe, not calendar days.
    """
    w = series_window("universe_id", "bar_date")
    base = prices.select(
        "universe_id", "bar_date", "t_price", "b_price", "y_level",
        log_return(F.col("t_price"), w).alias("t_ret"),
        log_return(F.col("b_price"), w).alias("b_ret"),
        first_difference(F.col("y_level"), w).alias("y_chg"))
    t, b, y = F.col("t_ret"), F.col("b_ret"), F.col("y_chg")
    feats = base.select(
        "universe_id", "bar_date", "t_price", "b_price", "y_level", "t_ret", "b_ret", "y_chg",
        *[F.lag(t, k).over(w).alias(f"t_ret_lag{k}") for k in (1, 2, 3, 5, 10)],
        *[F.lag(b, k).over(w).alias(f"b_ret_lag{k}") for k in (1, 2)],
        *[F.lag(y, k).over(w).alias(f"y_chg_lag{k}") for k in (1, 2)],
        *[full_window(F.avg(t), t, w, k).alias(f"t_mean_{k}") for k in (5, 10, 20)],
        *[full_window(F.stddev_samp(t), t, w, k).alias(f"t_std_{k}") for k in (5, 10, 20)],
        *[full_window(F.avg(b), b, w, k).alias(f"b_mean_{k}") for k in (5, 20)],
        (full_window(F.stddev_samp(t), t, w, 20) * F.lit(252 ** 0.5) * 100).alias("t_ann_vol_20"),
        F.weekday("bar_date").alias("day_of_week"),
        F.lead(t).over(w).alias("target"))
    return feats.na.drop()


FORECAST_FEATURE_COLUMNS = [
    "t_price", "b_price", "y_level", "t_ret", "b_ret", "y_chg",
    "t_ret_lag1", "t_ret_lag2", "t_ret_lag3", "t_ret_lag5", "t_ret_lag10",
    "b_ret_lag1", "b_ret_lag2", "y_chg_lag1", "y_chg_lag2",
    "t_mean_5", "t_mean_10", "t_mean_20", "t_std_5", "t_std_10", "t_std_20",
    "b_mean_5", "b_mean_20", "t_ann_vol_20", "day_of_week"]

REGIME_FEATURES = ["t_ret", "bond_ret", "yield_ret", "vol_ret", "gold_ret", "dollar_ret",
                   "oil_ret", "y_chg"]


def date_spine(targets: DataFrame, last_day) -> DataFrame:
    """Every calendar day of each universe's range (open end: ``last_day``)."""
    end = F.coalesce(F.col("end_date"), F.lit(last_day))
    return targets.select("universe_id", "ticker",
                          F.explode(F.sequence("start_date", end)).alias("bar_date"))


def regime_prices(bars: DataFrame, universes: DataFrame, last_day,
                  slots: dict[str, str] = REGIME_COVARIATES) -> DataFrame:
    """Outer alignment: every date where any of the seven series has a bar."""
    targets = universe_targets(universes, "regime")
    cov = covariate_table(bars, slots)
    target = bars.select("ticker", "bar_date", F.col("close").alias("t_price"))
    rows = (date_spine(targets, last_day)
            .join(target, ["ticker", "bar_date"], "left")
            .join(cov, "bar_date", "left"))
    present = F.lit(False)
    for c in ["t_price", *slots]:
        present = present | F.col(c).isNotNull()
    return deal_series(rows.filter(present).select("universe_id", "bar_date", "t_price", *slots),
                       targets, "universe_id")


def regime_features(prices: DataFrame) -> DataFrame:
    """Log returns of the seven series, yield change and next-day regime; gaps kept."""
    w = series_window("universe_id", "bar_date")

    def ret(c: str) -> Column:
        return log_return(F.col(c), w)

    base = prices.select(
        "universe_id", "bar_date", "t_price",
        ret("t_price").alias("t_ret"), ret("bond").alias("bond_ret"),
        ret("yield").alias("yield_ret"), ret("vol").alias("vol_ret"),
        ret("gold").alias("gold_ret"), ret("dollar").alias("dollar_ret"),
        ret("oil").alias("oil_ret"), first_difference(F.col("yield"), w).alias("y_chg"))
    return base.withColumn("regime", regime_label(F.lead("t_ret").over(w)))


def fill_both_ways(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Forward fill, then back fill, each column within ``keys``.

    The back fill is a forward fill over the descending order, which Spark
    evaluates as a running frame instead of an unbounded-following one.
    """
    asc = series_window(keys, order)
    desc = series_window(keys, F.col(order).desc())
    return df.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.last(c, True).over(running(asc)),
                     F.last(c, True).over(running(desc))).alias(c) for c in cols]
    ).select(*df.columns)
