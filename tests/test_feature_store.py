"""The stored forecasting table follows late deliveries and writes only what changed."""

import os

from pyspark.sql import functions as F

from tidemark.plans import feature_store as store
from tidemark.plans import forecasting
from tidemark.sources import tables


def test_refresh_leaves_the_table_of_all_deliveries(spark, odd, tmp_path):
    table_dir = str(tmp_path / "table")
    feed = tables.read_bar_feed(spark, odd)
    store.create_feature_table(spark, odd, feed.filter("delivered_at < '2026-03-01'"), table_dir)
    assert store.refresh_feature_table(spark, odd, feed, table_dir).count() > 0

    want = forecasting.forecast_table_with_split(spark, odd)
    keep = ["universe_id", "bar_date", "split", F.round("target", 9)]
    got = store.current_feature_table(spark, table_dir)
    assert sorted(got.select(*keep).collect()) == sorted(want.select(*keep).collect())

    assert store.refresh_feature_table(spark, odd, feed, table_dir).count() == 0
    assert sorted(f for f in os.listdir(table_dir)) == ["refresh=0", "refresh=1"]


def test_table_starts_empty_and_can_lose_every_row(spark, odd, tmp_path):
    table_dir = str(tmp_path / "table")
    feed = tables.read_bar_feed(spark, odd)
    store.create_feature_table(spark, odd, feed.limit(0), table_dir)
    added = store.refresh_feature_table(spark, odd, feed, table_dir)
    assert {r.change for r in added.select("change").distinct().collect()} == {"added"}
    removed = store.refresh_feature_table(spark, odd, feed.limit(0), table_dir)
    assert removed.count() == added.count()
    assert store.current_feature_table(spark, table_dir).count() == 0
