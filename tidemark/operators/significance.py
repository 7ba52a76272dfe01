"""Is a forecaster's directional accuracy more than drift and luck?

Each group's hits are tested against guessing the more common direction every
day (one-sided binomial test). Testing many groups at once turns up lucky
ones, so the p-values are corrected for the false discovery rate (Benjamini
and Hochberg, 1995) over all groups together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import sign_hit
from tidemark.operators.pooled import running_lowest, running_totals


def binomial_tail(hits: int, n: int, p: float) -> float:
    """Probability of at least ``hits`` successes in ``n`` draws of probability ``p``."""
    if hits <= 0 or p >= 1:
        return 1.0
    log_factorial = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n + 1)))))
    k = np.arange(hits, n + 1)
    log_terms = (log_factorial[n] - log_factorial[k] - log_factorial[n - k]
                 + k * np.log(p) + (n - k) * np.log1p(-p))
    return float(min(1.0, np.exp(log_terms).sum()))


def directional_tests(pairs: DataFrame, group: list[str]) -> DataFrame:
    """n, hits, trivial_acc, skill and p_value per group, over pairs with a nonzero truth."""
    @F.pandas_udf("double")
    def p_value(hits: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(*row) for row in zip(hits, n, p)], dtype=float)

    y, up = F.col("y_true"), F.avg((F.col("y_true") > 0).cast("double"))
    counted = pairs.where(y != 0).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sign_hit(y, F.col("y_pred"))).cast("bigint").alias("hits"),
        F.greatest(up, 1 - up).alias("trivial_acc"))
    return counted.select("*", (F.col("hits") / F.col("n") - F.col("trivial_acc")).alias("skill"),
                          p_value("hits", "n", "trivial_acc").alias("p_value"))


def with_discovery_rate(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add q_value, the false discovery rate at which a row passes, and significant.

    ``tests`` is read several times, so it should be a written table.
    """
    total = tests.count()
    whole = ["_whole"]
    counts = tests.groupBy(F.lit(0).alias("_whole"), "p_value").agg(F.count(F.lit(1)).alias("same"))
    reached = running_totals(counts.withColumn("as_large", F.col("same")), whole, "p_value", ["as_large"])
    up_to = total - F.col("as_large") + F.col("same")
    rates = running_lowest(reached.select("_whole", "p_value",
                                          (total * F.col("p_value") / up_to).alias("q_value")),
                           whole, "p_value", "q_value").drop("_whole")
    return tests.join(rates, "p_value").select(
        *tests.columns, "q_value", (F.col("q_value") <= alpha).alias("significant"))
