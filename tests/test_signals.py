"""The signal board matches SQL and takes nothing from other days."""

from pyspark.sql import functions as F

from tidemark.plans import signals
from tidemark.sources.bars import curated_bars
from tests.oracle import assert_same


def test_board_matches_sql(spark, odd):
    assert assert_same(signals.daily_signal_board(spark, odd), signals.DAILY_SIGNAL_BOARD_SQL,
                       odd, ["ticker"]) > 0


def test_day_before_any_forecast_has_bars_only(spark, odd):
    first_day = curated_bars(spark, odd).agg(F.min("bar_date")).first()[0]
    board = signals.daily_signal_board(spark, odd, first_day).toPandas()
    assert len(board) and (board.n_forecasts == 0).all()
    assert board.last_ret.isna().all() and board.mean_pred.isna().all() and board.crash_score.isna().all()
