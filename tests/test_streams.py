"""Streaming upserts equal the batch jobs, for any batch cuts, restarts and replays."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import stored_forecasts, streams
from tidemark.sources import bars as bar_source
from tidemark.sources import schemas, tables
from tidemark.streaming import bars as bar_stream
from tidemark.streaming import forecasts as forecast_stream
from tidemark.streaming import log
from tests.oracle import assert_same


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_forecast_stream_matches_merge(spark, odd):
    got = streams.stream_forecast_merge(spark, odd)
    key = ["model", "ticker", "origin_date", "horizon"]
    assert assert_same(got, stored_forecasts.MERGE_FORECAST_RUNS_SQL, odd, key) > 0


def _landing_in_parts(spark, root, name, order_col, parts, folder):
    """Write one table as ``parts`` files cut by ``order_col`` buckets."""
    df = tables.read_table(spark, root, name)
    bucket = F.ntile(parts).over(Window.orderBy(order_col, df.columns[0]))
    cut = df.withColumn("part", bucket)
    for p in range(1, parts + 1):
        (cut.filter(F.col("part") == p).drop("part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part-{p:03d}")))


def test_bar_stream_resumes_and_ignores_cuts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="bar-stream-")
    landing = os.path.join(scratch, "landing")
    _landing_in_parts(spark, sf001, "bar_feed", "delivered_at", 6, os.path.join(scratch, "all"))
    os.makedirs(landing)
    parts = sorted(os.listdir(os.path.join(scratch, "all")))
    table_dir = os.path.join(scratch, "table")
    instruments = tables.read_instruments(spark, sf001)
    days = tables.read_trading_days(spark, sf001)

    def run_once():
        stream = log.read_landing(spark, landing, schemas.BAR_FEED, max_files_per_trigger=1)
        q = bar_stream.start_bar_upsert(stream, instruments, table_dir, available_now=True)
        q.awaitTermination()

    # First half, stop, then the rest arrives and the job restarts.
    def deliver(part):
        folder = os.path.join(scratch, "all", part)
        (data,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, data), os.path.join(landing, part + ".parquet"))

    for p in parts[:3]:
        deliver(p)
    run_once()
    for p in parts[3:]:
        deliver(p)
    run_once()
    n_batches = log.read_log(spark, os.path.join(table_dir, "winners")) \
        .select("batch_id").distinct().count()
    assert n_batches >= 6
    want = bar_source.curated_bars(spark, sf001)
    got = bar_stream.current_bars(spark, table_dir, days)
    assert _rows(got) == _rows(want)


def test_replayed_batches_change_nothing(spark, odd):
    scratch = tempfile.mkdtemp(prefix="replay-")
    bar_dir = os.path.join(scratch, "bars")
    fc_dir = os.path.join(scratch, "forecasts")
    feed = tables.read_bar_feed(spark, odd)
    fc = tables.read_forecasts(spark, odd)
    write_bars = bar_stream._batch_writer(tables.read_instruments(spark, odd), bar_dir)
    # Batch 0 is written twice, as after a crash before its commit.
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    for batch_id, batch in [(0, first), (0, first), (1, second)]:
        write_bars(batch, batch_id)
        log.append_batch(forecast_stream.partial_merge(
            fc.filter(F.col("forecast_id") % 2 == batch_id)), os.path.join(fc_dir, "partials"),
            batch_id)
    days = tables.read_trading_days(spark, odd)
    assert _rows(bar_stream.current_bars(spark, bar_dir, days)) == \
        _rows(bar_source.curated_bars(spark, odd))
    assert _rows(forecast_stream.current_forecasts(spark, fc_dir)) == \
        _rows(stored_forecasts.merge_forecast_runs(spark, odd))


def test_batch_and_stream_quarantine_the_same_rows_across_compactions(spark, odd):
    feed = tables.read_bar_feed(spark, odd)
    # Made-up deliveries of an unknown symbol: each sent twice, half of them provisional.
    strange = feed.where("status = 'final'").limit(20).withColumns({
        "symbol": F.lit("NOSUCH"), "bar_id": F.col("bar_id") + 10 ** 9,
        "status": F.expr("if(bar_id % 2 = 0, 'final', 'provisional')")})
    strange = spark.createDataFrame(strange.collect(), feed.schema)
    feed = feed.unionByName(strange).unionByName(strange)
    instruments, days = tables.read_instruments(spark, odd), tables.read_trading_days(spark, odd)
    scratch = tempfile.mkdtemp(prefix="bar-compaction-")
    landing, table_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    columns = ["bar_id", "bar_date", "ticker", "delivered_at", "reason"]
    for turn in range(3):
        feed.where(F.pmod(F.xxhash64("bar_id"), F.lit(3)) == turn).repartition(2).write.mode(
            "append").parquet(landing)
        stream = log.read_landing(spark, landing, schemas.BAR_FEED, max_files_per_trigger=1)
        bar_stream.start_bar_upsert(stream, instruments, table_dir,
                                    available_now=True).awaitTermination()
        before = [_rows(read(spark, table_dir, days).select(*cut)) for read, cut in
                  ((bar_stream.current_bars, ["*"]), (bar_stream.quarantine, columns))]
        assert bar_stream.compact_bar_table(spark, table_dir).number == turn + 1
        assert bar_stream.compact_bar_table(spark, table_dir).number == turn + 1
        after = [_rows(read(spark, table_dir, days).select(*cut)) for read, cut in
                 ((bar_stream.current_bars, ["*"]), (bar_stream.quarantine, columns))]
        assert after == before
    judged = bar_source.judge_deliveries(feed, instruments, days)
    assert after[0] == _rows(bar_source.accepted_bars(judged))
    assert after[1] == _rows(judged.where("reason is not null").select(*columns))
    assert sum(row[2] is None for row in after[1]) == strange.where("status = 'final'").count()
