"""Chronological train / validation / test assignment by position in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN, VAL, TEST = "train", "val", "test"


def split_column(keys: list[str], order_col: str, form: str = "sum",
                 train_ratio: float = 0.70, val_ratio: float = 0.15) -> Column:
    """Split label of each row from its 1-based position i among n rows.

    train if i <= floor(0.70 n); val if i <= floor(0.70 n) + floor(0.15 n)
    ('sum' form) or i <= floor(0.85 n) ('single' form); else test. The
    ratios are doubles, so n = 90 gives 62/13/15 and 62/14/14.
    """
    if form not in ("sum", "single"):
        raise ValueError(f"unknown split form {form!r}")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    i = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    train_end = F.floor(n * F.lit(float(train_ratio)))
    if form == "sum":
        val_end = train_end + F.floor(n * F.lit(float(val_ratio)))
    else:
        val_end = F.floor(n * F.lit(float(train_ratio + val_ratio)))
    return (F.when(i <= train_end, F.lit(TRAIN))
            .when(i <= val_end, F.lit(VAL))
            .otherwise(F.lit(TEST)))


def chronological_split(df: DataFrame, keys: list[str], order_col: str,
                        form: str = "sum", out_col: str = "split") -> DataFrame:
    """Add ``out_col`` to every row; one window per series, no cross-series work."""
    return df.withColumn(out_col, split_column(keys, order_col, form))
