"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and works on everything that its
predecessor kept; ``root`` is the folder with the labels and benchmark
tables. ``run`` applies them in order to the documents table and writes the
result of each under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import contamination, packing, quality_rules, simhash, site_lines
from tidemark.llm.tables import read, written


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    labels = read(spark, root, "labels")
    return quality_rules.keep_documents(docs, quality_rules.learn_field(docs, labels))


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the lines that many documents of a source repeat."""
    return site_lines.without_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_contaminated(docs, read(spark, root, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
