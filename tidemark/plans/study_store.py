"""The regime studies on disk, one folder per split, for modelling sessions.

A session that needs the test rows reads only their files: the split is the
stored table's partition column, so Spark skips the others by their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import align
from tidemark.operators.split import chronological_split
from tidemark.plans import regimes
from tidemark.session import run_folder

SPLITS = ("train", "val", "test")
VALUES = ["t_price", *regimes.FEATURES]
COLUMNS = ["universe_id", "bar_date", "split", *VALUES, "regime"]
SCHEMA = ("universe_id bigint, bar_date date, " + ", ".join(f"{c} double" for c in VALUES)
          + ", regime string, split string")


def store_studies(spark: SparkSession, root: str, folder: str) -> None:
    """Write ``filled``, the labelled rows with gaps filled and splits, and ``with_gaps``.

    A gap takes the universe's nearest earlier value, or else the nearest
    later one. Labels are never filled. Rows are split by time after those without
    a label are gone.
    """
    regimes.regime_table(spark, root).write.parquet(f"{folder}/with_gaps")
    rows = align.fill_both_ways(spark.read.parquet(f"{folder}/with_gaps"), regimes.KEY, "bar_date", VALUES)
    (chronological_split(rows.filter(F.col("regime").isNotNull()), regimes.KEY, "bar_date")
     .select(*COLUMNS).write.partitionBy("split").parquet(f"{folder}/filled"))


def read_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """The stored rows of one split, or of all three for 'full'."""
    if split not in (*SPLITS, "full"):
        raise ValueError(f"split must be one of {(*SPLITS, 'full')}, not {split!r}")
    rows = spark.read.schema(SCHEMA).parquet(f"{folder}/filled").select(*COLUMNS)
    return rows if split == "full" else rows.filter(F.col("split") == split)


def load_study_split(spark: SparkSession, root: str, split: str = "test") -> DataFrame:
    """Store the studies in a new folder and load one of their splits."""
    folder = run_folder(spark, "studies")
    store_studies(spark, root, folder)
    return read_split(spark, folder, split)


def _filled(c: str) -> str:
    part = "PARTITION BY universe_id ORDER BY bar_date ROWS BETWEEN"
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER ({part} UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({c} IGNORE NULLS) OVER ({part} CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}")


# Filled labelled rows of the last part of every universe.
LOAD_STUDY_SPLIT_SQL = f"""
WITH f AS (SELECT universe_id, bar_date, {', '.join(map(_filled, VALUES))}, regime
           FROM ({regimes.REGIME_FEATURE_TABLE_SQL})),
n AS (SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY bar_date) AS i,
             count(*) OVER (PARTITION BY universe_id) AS cnt FROM f WHERE regime IS NOT NULL)
SELECT universe_id, bar_date, 'test' AS split, {', '.join(VALUES)}, regime FROM n
WHERE i > floor(cnt * 0.7::DOUBLE) + floor(cnt * 0.15::DOUBLE)
"""
