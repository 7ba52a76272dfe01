"""Properties: fits ignore val and test rows, series stay apart, forecasts are
causal, and results do not depend on partitioning."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from tidemark.sources import bars as bar_source
from tidemark.sources import tables

FEATS = ["a", "b"]


def _panel(spark, universes=(1,), n=120, seed=0, val_scale=1.0):
    # Made-up panel: two features, the class follows the sign of a + b.
    rng = np.random.default_rng(seed)
    rows = []
    for u in universes:
        x = rng.normal(size=(n, 2))
        for i in range(n):
            split = "train" if i < 80 else ("val" if i < 100 else "test")
            a, b = (x[i] * val_scale) if split == "val" else x[i]
            a = None if i % 9 == 4 else float(a)
            label = ["crash", "correction", "normal", "rally"][int(x[i].sum() > 0) * 2 + i % 2]
            rows.append((u, dt.date(2020, 1, 1) + dt.timedelta(days=i), split, a, float(b),
                         label))
    return spark.createDataFrame(rows, "universe_id bigint, bar_date date, split string, "
                                       "a double, b double, regime string")


def _by_key(df, split=None):
    pdf = df.toPandas()
    if split:
        pdf = pdf[pdf.split == split]
    return pdf.sort_values(["universe_id", "bar_date"]).reset_index(drop=True)


def test_curation_ignores_partitioning(spark, odd):
    feed = tables.read_bar_feed(spark, odd)
    inst = tables.read_instruments(spark, odd)
    days = tables.read_trading_days(spark, odd)
    a = bar_source.curate_bars(feed, inst, days)
    b = bar_source.curate_bars(feed.repartition(7, "vendor").sortWithinPartitions(F.rand(3)),
                               inst, days)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
