"""Declared schemas of the input tables.

Reading with a declared schema means a vendor file that drifts (an extra
column, a widened type) fails loudly or is projected away instead of
silently changing the meaning of a job.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BAR_FEED = _schema(
    ("bar_id", LongType()),
    ("symbol", StringType()),
    ("bar_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("vendor", StringType()),
    ("status", StringType()),
    ("delivered_at", TimestampType()),
    ("file_name", StringType()),
)

INSTRUMENTS = _schema(
    ("ticker", StringType()),
    ("name", StringType()),
    ("asset_class", StringType()),
    ("quote_kind", StringType()),
    ("currency", StringType()),
    ("exchange", StringType()),
    ("first_trade_date", DateType()),
    ("last_trade_date", DateType()),
)

TRADING_DAYS = _schema(
    ("day", DateType()),
    ("is_open", BooleanType()),
    ("weekday", IntegerType()),
    ("closure_reason", StringType()),
)

UNIVERSES = _schema(
    ("universe_id", LongType()),
    ("universe_name", StringType()),
    ("kind", StringType()),
    ("ticker", StringType()),
    ("role", StringType()),
    ("member_order", IntegerType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

FORECASTS = _schema(
    ("forecast_id", LongType()),
    ("model", StringType()),
    ("ticker", StringType()),
    ("origin_date", DateType()),
    ("horizon", IntegerType()),
    ("y_pred", DoubleType()),
    ("quantiles", ArrayType(DoubleType())),
    ("run_id", StringType()),
    ("created_at", TimestampType()),
)

DETECTOR_SCORES = _schema(
    ("score_id", LongType()),
    ("detector", StringType()),
    ("ticker", StringType()),
    ("score_date", DateType()),
    ("split", StringType()),
    ("crash_score", DoubleType()),
    ("class_probs", ArrayType(DoubleType())),
)

TABLES = {
    "bar_feed": BAR_FEED,
    "instruments": INSTRUMENTS,
    "trading_days": TRADING_DAYS,
    "universes": UNIVERSES,
    "forecasts": FORECASTS,
    "detector_scores": DETECTOR_SCORES,
}

CURATED_BARS = _schema(
    ("ticker", StringType()),
    ("bar_date", DateType()),
    ("close", DoubleType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("volume", LongType()),
    ("vendor", StringType()),
    ("delivered_at", TimestampType()),
)
