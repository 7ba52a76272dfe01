"""Boilerplate lines: text that a large share of a site's pages repeat.

For every site the number of pages with a line is divided by the site's
number of pages. Lines above ``ratio`` are removed from all of that site's
pages, on small sites as on large ones. ``min_pages`` only tells a repeated
line from one that stands on a single page.

A site has at most (lines per page / ``ratio``) such lines, so its list fits
one row and joins to the pages by site; a site with a large share of all
pages is counted map-side first, and its pages stay spread in the join.

Lines are compared without outer white space and blank lines always stay.
Null sites form one site of their own, null texts stay null, and a text whose
lines all go becomes empty. Rows with equal ids are separate pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read

RATIO = 0.05
MIN_PAGES = 2


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def site_boilerplate(pages: DataFrame, site: str, text: str, ratio: float = RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with repeated lines: site_key and the keys of those lines."""
    key = F.xxhash64(F.col(site)).alias("site_key")
    totals = pages.groupBy(key).agg(F.count("*").alias("pages"))
    keys = F.array_distinct(F.transform(
        F.filter(text_lines(F.col(text)), lambda x: F.trim(x) != ""), line_key))
    lines = (pages.select(key, F.explode(keys).alias("line_key"))
             .groupBy("site_key", "line_key").agg(F.count("*").alias("with_line"))
             .where(F.col("with_line") >= min_pages))
    return (lines.join(totals, "site_key").where(F.col("with_line") > ratio * F.col("pages"))
            .groupBy("site_key").agg(F.collect_set("line_key").alias("line_keys")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages with a struct column ``site_lines``: the kept text and line counts."""
    found = site_boilerplate(pages, site, text, ratio, min_pages)
    row = F.struct("*").alias("page")
    lines = text_lines(F.col(f"page.`{text}`"))
    kept = F.when(F.col("line_keys").isNull(), lines).otherwise(F.filter(
        lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("line_keys"), line_key(x))))
    joined = (pages.select(row, F.xxhash64(F.col(site)).alias("site_key"))
              .join(found, "site_key", "left"))
    return (joined.select("page", lines.alias("before"), kept.alias("after"))
            .select("page", F.struct(
                F.array_join("after", "\n").alias("text"),
                F.coalesce(F.size("before"), F.lit(0)).alias("n_lines"),
                F.coalesce(F.size("before") - F.size("after"), F.lit(0)).alias("n_removed"))
                .alias("site_lines")))


def without_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                        ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages with the same columns and their boilerplate lines removed."""
    return drop_boilerplate(pages, site, text, ratio, min_pages).select(
        *(F.col("site_lines.text").alias(name) if name == text else F.col(f"page.`{name}`")
          for name in pages.columns))


def document_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without its source's boilerplate, and how many lines went."""
    return drop_boilerplate(read(spark, root, "documents")).select("page.doc_id", "site_lines.*")
