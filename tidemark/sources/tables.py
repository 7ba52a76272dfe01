"""Readers for the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_feed")


def read_instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def read_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trading_days")


def read_universes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "universes")


def read_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecasts")


def read_detector_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detector_scores")
