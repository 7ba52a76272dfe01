import pytest


def test_split_counts_follow_double_ratios(spark):
    from tidemark.operators.split import chronological_split
    import datetime as dt
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(90)]
    df = spark.createDataFrame(rows, "ticker string, bar_date date")
    got = {r.split: r["count"] for r in
           chronological_split(df, ["ticker"], "bar_date").groupBy("split").count().collect()}
    assert got == {"train": 62, "val": 13, "test": 15}
    got = {r.split: r["count"] for r in
           chronological_split(df, ["ticker"], "bar_date", "single")
           .groupBy("split").count().collect()}
    assert got == {"train": 62, "val": 14, "test": 14}
