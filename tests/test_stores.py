"""Stored studies are read by split, and price files by their headers."""

import pytest

from tests.oracle import assert_same
from tidemark.plans import study_store


def test_stored_split_matches_sql(spark, odd):
    assert assert_same(study_store.load_study_split(spark, odd), study_store.LOAD_STUDY_SPLIT_SQL, odd,
                       ["universe_id", "bar_date"]) > 0


def test_only_the_files_of_a_split_are_read(spark, odd, tmp_path):
    folder = str(tmp_path / "studies")
    study_store.store_studies(spark, odd, folder)
    parts = {split: study_store.read_split(spark, folder, split) for split in (*study_store.SPLITS, "full")}
    counts = {split: rows.count() for split, rows in parts.items()}
    assert counts.pop("full") == sum(counts.values())
    assert all("split=val" in path for path in
               parts["val"].selectExpr("input_file_name() x").distinct().toPandas()["x"])
    plan = parts["val"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan and "PushedFilters: []" in plan
    assert spark.read.parquet(f"{folder}/with_gaps").filter("gold_ret is null").count()
    with pytest.raises(ValueError):
        study_store.read_split(spark, folder, "later")
