"""Reading documents, splitting them into folds, and writing shared tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.tables import table_path

#: The columns of the documents table.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo the number of folds."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared folder and read it back.

    Later jobs then start from files that every executor can read, and a
    lost executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    where: Column | None = None) -> DataFrame:
    """At most ``per_class`` labelled documents of each of the classes 0 and 1.

    The ids with the smallest hashes are taken, so the choice does not
    depend on partitioning. Only those ids (2 x ``per_class``) are broadcast
    to find the texts.
    """
    chosen = labels.where(F.col("doc_id").isNotNull())
    if where is not None:
        chosen = chosen.where(where)
    sides = [chosen.where(F.col(label) == side)
             .select("doc_id", F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for side in (0, 1)]
    ids = sides[0].unionByName(sides[1]).dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
