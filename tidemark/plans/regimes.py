"""Regime-universe jobs: the regime table and its profiles.

A regime universe aligns a target with six shared covariates (bond, yield,
volatility, gold, dollar, oil) on every date where any of them has a bar,
keeps the gaps, and labels each row with the regime of the next row's
target return. Profiles here are grouped aggregates per universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import REGIME_CLASSES, class_order, safe_corr
from tidemark.operators import align
from tidemark.operators.split import chronological_split as add_split
from tidemark.plans.bars import CURATED_BARS_SQL
from tidemark.session import run_folder
from tidemark.sources import bars as bar_source
from tidemark.sources import tables

KEY = ["universe_id"]
FEATURES = align.REGIME_FEATURES
AUDIT_COLUMNS = ["t_price", *FEATURES, "regime"]


def last_calendar_day(spark: SparkSession, root: str):
    """Last day of the trading calendar: the open end of a universe's range."""
    return tables.read_trading_days(spark, root).agg(F.max("day")).first()[0]


def regime_table(spark: SparkSession, root: str) -> DataFrame:
    """The regime table with gaps, one row per (universe_id, bar_date)."""
    bars = bar_source.curated_bars(spark, root)
    prices = align.regime_prices(bars, tables.read_universes(spark, root),
                                 last_calendar_day(spark, root))
    return align.regime_features(prices)


def regime_table_with_split(spark: SparkSession, root: str) -> DataFrame:
    return add_split(regime_table(spark, root), KEY, "bar_date")


def regime_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the table with gaps, a filled copy and the split table; return the first.

    The filled copy forward- then back-fills every column over the
    universe's rows. The three are written from one persisted pass.
    """
    out_dir = run_folder(spark, "regime_features")
    gaps = regime_table_with_split(spark, root).persist()
    gaps.drop("split").write.mode("errorifexists").parquet(f"{out_dir}/with_gaps")
    fill_cols = ["t_price", *FEATURES, "regime"]
    align.fill_both_ways(gaps.drop("split"), KEY, "bar_date", fill_cols) \
        .write.mode("errorifexists").parquet(f"{out_dir}/filled")
    gaps.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/splits")
    gaps.unpersist()
    return spark.read.parquet(f"{out_dir}/with_gaps")


def _null_flags(cols: list[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                        F.col(c).isNull().alias("missing")) for c in cols]))


def missing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per universe and column: missing count, share and first/last observed date."""
    long = regime_table(spark, root).select(*KEY, "bar_date", _null_flags(AUDIT_COLUMNS).alias("f"))
    miss = F.col("f.missing")
    agg = long.groupBy(*KEY, F.col("f.column").alias("column")).agg(
        F.count_if(miss).alias("n_missing"), F.count(F.lit(1)).alias("rows"),
        F.min(F.when(~miss, F.col("bar_date"))).alias("first_obs"),
        F.max(F.when(~miss, F.col("bar_date"))).alias("last_obs"))
    pct = F.round(100 * F.col("n_missing") / F.col("rows"), 2)
    return agg.select(*KEY, "column", "n_missing", pct.alias("pct_missing"), "first_obs",
                      "last_obs")


def missing_by_year(spark: SparkSession, root: str) -> DataFrame:
    long = regime_table(spark, root).select(*KEY, F.year("bar_date").alias("year"),
                                            _null_flags(FEATURES).alias("f"))
    return long.groupBy(*KEY, "year", F.col("f.column").alias("column")).agg(
        F.count(F.lit(1)).alias("rows"),
        (100 * F.count_if(F.col("f.missing")) / F.count(F.lit(1))).alias("pct_missing"))


def _labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("regime").isNotNull())


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each regime class per universe, absent classes with 0."""
    rows = _labelled(regime_table(spark, root))
    counts = rows.groupBy(*KEY, "regime").agg(F.count(F.lit(1)).alias("n"))
    grid = (counts.select(*KEY).distinct()
            .select(*KEY, F.explode(F.array(*[F.lit(c) for c in REGIME_CLASSES])).alias("regime")))
    out = grid.join(counts, [*KEY, "regime"], "left").withColumn(
        "count", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("count").over(Window.partitionBy(*KEY))
    return out.select(*KEY, "regime", class_order(F.col("regime")).alias("class_order"),
                      "count", (100 * F.col("count") / total).alias("pct"))


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    rows = _labelled(regime_table_with_split(spark, root))
    counts = rows.groupBy(*KEY, "split", "regime").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*KEY, "split"))
    return counts.select(*KEY, "split", "regime", "count",
                         (100 * F.col("count") / total).alias("pct"))


def _feature_values(df: DataFrame, scale: float = 1.0) -> DataFrame:
    """Long (universe_id, bar_date, regime, feature, value) of non-null features."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                         (F.col(c) * scale).alias("value"))
                                for c in FEATURES]))
    return (df.select(*KEY, "bar_date", "regime", cells.alias("c"))
            .select(*KEY, "bar_date", "regime", "c.feature", "c.value")
            .filter(F.col("value").isNotNull()))


def class_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers of each feature x 100 per regime class."""
    vals = _feature_values(_labelled(regime_table(spark, root)), 100.0)
    group = [*KEY, "regime", "feature"]
    q = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(*group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*group, (F.col("q1") - 1.5 * iqr).alias("lo"),
                      (F.col("q3") + 1.5 * iqr).alias("hi"))
    whiskers = vals.join(fences, group).groupBy(*group).agg(
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("whisker_hi"))
    return q.join(whiskers, group).select(*group, "n", "q1", "median", "q3", "whisker_lo",
                                          "whisker_hi")


def class_profile(spark: SparkSession, root: str) -> DataFrame:
    """Class means of each feature, z-scored across the classes present."""
    vals = _feature_values(_labelled(regime_table(spark, root)))
    means = vals.groupBy(*KEY, "feature", "regime").agg(F.avg("value").alias("mean"))
    w = Window.partitionBy(*KEY, "feature")
    z = F.when(F.count("mean").over(w) >= 2,
               (F.col("mean") - F.avg("mean").over(w)) / (F.stddev_samp("mean").over(w) + 1e-12))
    return means.select(*KEY, "feature", "regime", "mean", z.alias("z"))


def yearly_crash_rate(spark: SparkSession, root: str) -> DataFrame:
    rows = _labelled(regime_table(spark, root))
    per_year = rows.groupBy(*KEY, F.year("bar_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        (100 * F.avg((F.col("regime") == "crash").cast("double"))).alias("crash_pct"))
    return per_year.withColumn("mean_crash_pct",
                               F.avg("crash_pct").over(Window.partitionBy(*KEY)))


def regime_events(spark: SparkSession, root: str) -> DataFrame:
    rows = regime_table(spark, root).filter(F.col("regime").isin("crash", "rally"))
    return (rows.na.drop(subset=["t_price", "t_ret", "vol_ret"])
            .select(*KEY, "bar_date", "regime", "t_price", "t_ret", "vol_ret"))


def missing_indicators(spark: SparkSession, root: str) -> DataFrame:
    rows = regime_table(spark, root)
    return rows.select(*KEY, "bar_date", *[
        F.col(c).isNull().cast("tinyint").alias(f"was_missing_{name}")
        for name, c in (("gold", "gold_ret"), ("oil", "oil_ret"), ("dollar", "dollar_ret"))])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered feature pair.

    One aggregation gives the distinct pairs of each universe side by side;
    its single row then turns into one row per ordered pair.
    """
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    wide = regime_table(spark, root).groupBy(*KEY).agg(*[
        F.struct(F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias("n"),
                 safe_corr(F.col(a), F.col(b)).alias("corr")).alias(f"{a}|{b}")
        for a, b in pairs])
    cells = [F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), F.col(f"{a}|{b}").alias("c"))
             for a, b in pairs for x, y in {(a, b), (b, a)}]
    return (wide.select(*KEY, F.explode(F.array(*cells)).alias("cell"))
            .select(*KEY, "cell.a", "cell.b", "cell.c.n", "cell.c.corr"))


# ---------------------------------------------------------------- SQL checks

_REGIME_COV = {"bond": "TRSF", "yield": "^YLDT", "vol": "^VLTY", "gold": "GLDQ",
               "dollar": "USDQ", "oil": "OILQ"}
_COV_COLS = ",\n  ".join(f"max(close) FILTER (WHERE ticker = '{t}') AS \"{n}\""
                         for n, t in _REGIME_COV.items())
_TICKERS = ", ".join(f"'{t}'" for t in _REGIME_COV.values())


def _ret(c: str) -> str:
    return f'ln("{c}" / nullif(lag("{c}") OVER w, 0))'


# The regime table with gaps.
REGIME_FEATURE_TABLE_SQL = f"""
WITH bars AS ({CURATED_BARS_SQL}),
tgt AS (SELECT DISTINCT universe_id, ticker, start_date, end_date FROM universes
        WHERE kind = 'regime' AND role = 'target'),
cov AS (SELECT bar_date, {_COV_COLS} FROM bars WHERE ticker IN ({_TICKERS}) GROUP BY bar_date),
dates AS (SELECT t.universe_id, t.ticker, t.start_date, t.end_date, b.bar_date
          FROM tgt t JOIN bars b ON b.ticker = t.ticker
          UNION
          SELECT t.universe_id, t.ticker, t.start_date, t.end_date, c.bar_date FROM tgt t, cov c),
al AS (SELECT d.universe_id, d.bar_date, tb.close AS t_price, c."bond", c."yield", c."vol",
              c."gold", c."dollar", c."oil"
       FROM dates d LEFT JOIN bars tb ON tb.ticker = d.ticker AND tb.bar_date = d.bar_date
       LEFT JOIN cov c ON c.bar_date = d.bar_date
       WHERE d.bar_date >= d.start_date AND (d.end_date IS NULL OR d.bar_date <= d.end_date)),
r AS (SELECT universe_id, bar_date, t_price, {_ret('t_price')} AS t_ret, {_ret('bond')} AS bond_ret,
             {_ret('yield')} AS yield_ret, {_ret('vol')} AS vol_ret, {_ret('gold')} AS gold_ret,
             {_ret('dollar')} AS dollar_ret, {_ret('oil')} AS oil_ret,
             "yield" - lag("yield") OVER w AS y_chg
      FROM al WINDOW w AS (PARTITION BY universe_id ORDER BY bar_date))
SELECT *, CASE WHEN n <= -0.02 THEN 'crash' WHEN n <= -0.005 THEN 'correction'
               WHEN n <= 0.005 THEN 'normal' WHEN n IS NOT NULL THEN 'rally' END AS regime
FROM (SELECT *, lead(t_ret) OVER (PARTITION BY universe_id ORDER BY bar_date) AS n FROM r)
"""
REGIME_FEATURE_TABLE_SQL = f"SELECT * EXCLUDE (n) FROM ({REGIME_FEATURE_TABLE_SQL})"

_RT = f"({REGIME_FEATURE_TABLE_SQL})"

# The regime table with each universe's chronological split.
REGIME_TABLE_WITH_SPLIT_SQL = f"""(SELECT *, CASE WHEN i <= floor(cnt * 0.7::DOUBLE) THEN 'train'
    WHEN i <= floor(cnt * 0.7::DOUBLE) + floor(cnt * 0.15::DOUBLE) THEN 'val' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY bar_date) AS i,
               count(*) OVER (PARTITION BY universe_id) AS cnt FROM {_RT}))"""

_FEATURE_LIST = ", ".join(f"'{c}'" for c in FEATURES)

# Missing counts, shares and observed range per universe and column.
MISSING_AUDIT_SQL = f"""
WITH u AS (UNPIVOT (SELECT universe_id, bar_date,
             {", ".join(f"({c} IS NULL)::INT AS {c}" for c in AUDIT_COLUMNS)} FROM {_RT})
           ON {", ".join(AUDIT_COLUMNS)} INTO NAME "column" VALUE miss)
SELECT universe_id, "column", sum(miss)::BIGINT AS n_missing,
       round(100.0 * sum(miss) / count(*), 2) AS pct_missing,
       min(bar_date) FILTER (WHERE miss = 0) AS first_obs,
       max(bar_date) FILTER (WHERE miss = 0) AS last_obs
FROM u GROUP BY universe_id, "column"
"""

# Percent missing per universe, year and feature.
MISSING_BY_YEAR_SQL = f"""
WITH u AS (UNPIVOT (SELECT universe_id, year(bar_date)::INTEGER AS year,
             {", ".join(f"({c} IS NULL)::INT AS {c}" for c in FEATURES)} FROM {_RT})
           ON {", ".join(FEATURES)} INTO NAME "column" VALUE miss)
SELECT universe_id, year, "column", count(*) AS rows, 100.0 * sum(miss) / count(*) AS pct_missing
FROM u GROUP BY ALL
"""

# Count and share of each class per universe.
CLASS_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT * FROM {_RT} WHERE regime IS NOT NULL),
g AS (SELECT DISTINCT universe_id FROM l),
c AS (SELECT unnest(['crash', 'correction', 'normal', 'rally']) AS regime,
             unnest([1, 2, 3, 4]) AS class_order)
SELECT g.universe_id, c.regime, c.class_order::INTEGER AS class_order,
       count(l.regime) AS count,
       100.0 * count(l.regime) / (SELECT count(*) FROM l l2 WHERE l2.universe_id = g.universe_id) AS pct
FROM g CROSS JOIN c LEFT JOIN l ON l.universe_id = g.universe_id AND l.regime = c.regime
GROUP BY g.universe_id, c.regime, c.class_order
"""

# Class shares within each split.
SPLIT_CLASS_BALANCE_SQL = f"""
SELECT universe_id, split, regime, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY universe_id, split) AS pct
FROM {REGIME_TABLE_WITH_SPLIT_SQL} WHERE regime IS NOT NULL GROUP BY universe_id, split, regime
"""

_LONG_SQL = f"""(UNPIVOT (SELECT universe_id, bar_date, regime, {", ".join(FEATURES)}
  FROM {_RT} WHERE regime IS NOT NULL) ON {", ".join(FEATURES)} INTO NAME feature VALUE value)"""

# Quartiles and whiskers of each feature x 100 by class.
CLASS_BOX_STATS_SQL = f"""
WITH v AS (SELECT universe_id, regime, feature, value * 100 AS value FROM {_LONG_SQL}),
q AS (SELECT universe_id, regime, feature, count(*) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.universe_id, q.regime, q.feature, q.n, q.q1, q.median, q.q3,
  min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM q JOIN v USING (universe_id, regime, feature)
GROUP BY q.universe_id, q.regime, q.feature, q.n, q.q1, q.median, q.q3
"""

# Class means of each feature, z-scored across classes.
CLASS_PROFILE_SQL = f"""
WITH m AS (SELECT universe_id, feature, regime, avg(value) AS mean FROM {_LONG_SQL} GROUP BY ALL)
SELECT universe_id, feature, regime, mean,
  CASE WHEN count(mean) OVER w >= 2
       THEN (mean - avg(mean) OVER w) / (stddev_samp(mean) OVER w + 1e-12) END AS z
FROM m WINDOW w AS (PARTITION BY universe_id, feature)
"""

# Crash share per year and its mean over years.
YEARLY_CRASH_RATE_SQL = f"""
WITH y AS (SELECT universe_id, year(bar_date)::INTEGER AS year, count(*) AS n,
             100.0 * avg((regime = 'crash')::INT) AS crash_pct
           FROM {_RT} WHERE regime IS NOT NULL GROUP BY ALL)
SELECT *, avg(crash_pct) OVER (PARTITION BY universe_id) AS mean_crash_pct FROM y
"""

# Crash and rally days with price, return and volatility change.
REGIME_EVENTS_SQL = f"""
SELECT universe_id, bar_date, regime, t_price, t_ret, vol_ret FROM {_RT}
WHERE regime IN ('crash', 'rally') AND t_price IS NOT NULL AND t_ret IS NOT NULL
  AND vol_ret IS NOT NULL
"""

# Missing flags of the late-starting covariates.
MISSING_INDICATORS_SQL = f"""
SELECT universe_id, bar_date, (gold_ret IS NULL)::TINYINT AS was_missing_gold,
       (oil_ret IS NULL)::TINYINT AS was_missing_oil,
       (dollar_ret IS NULL)::TINYINT AS was_missing_dollar
FROM {_RT}
"""

_PAIR_ROWS = " UNION ALL ".join(
    f"SELECT universe_id, '{a}' AS a, '{b}' AS b, {a} AS x, {b} AS y FROM t"
    for a in FEATURES for b in FEATURES)

# Pairwise-complete correlation of every ordered feature pair.
CORRELATION_MATRIX_SQL = f"""
WITH t AS (SELECT * FROM {_RT}),
c AS ({_PAIR_ROWS})
SELECT universe_id, a, b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
  CASE WHEN stddev_samp(CASE WHEN y IS NOT NULL THEN x END)
            * stddev_samp(CASE WHEN x IS NOT NULL THEN y END) > 0
       THEN covar_samp(x, y) / (stddev_samp(CASE WHEN y IS NOT NULL THEN x END)
                                * stddev_samp(CASE WHEN x IS NOT NULL THEN y END)) END AS corr
FROM c GROUP BY ALL
"""
