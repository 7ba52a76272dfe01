"""Regime-model preparation and classifiers: imputation, scaling, rebalancing, fits.

All jobs start from the regime table with each universe's chronological
split; every fitted quantity (fill values, scales, class shares, model
coefficients) is learned on train rows of the universe only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import REGIME_CLASSES
from tidemark.operators import (boosting, calibration, classify, detection, explain, impute,
                                rebalance, trees)
from tidemark.plans import regimes
from tidemark.session import run_folder

KEY = ["universe_id"]
FEATURES = regimes.FEATURES
OUT_COLUMNS = ["universe_id", "bar_date", "split", *FEATURES, "regime"]


def regime_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regime table rows with their split: the input of every modeling job."""
    return regimes.regime_table_with_split(spark, root).select(*OUT_COLUMNS)


def impute_from_train(spark: SparkSession, root: str, method: str = "mean") -> DataFrame:
    return impute.impute_from_train(regime_rows(spark, root), KEY, FEATURES, method)


def impute_fill_within_split(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_fill_within_split(regime_rows(spark, root), KEY, "bar_date", FEATURES)


def impute_linear(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_linear(regime_rows(spark, root), KEY, "bar_date", FEATURES)


def impute_knn(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return impute.impute_knn(regime_rows(spark, root), KEY, "bar_date", FEATURES, k)


def impute_iterative(spark: SparkSession, root: str, max_rounds: int = 10,
                     tol: float = 1e-3) -> DataFrame:
    """Round-robin Bayesian-ridge imputation per universe, fitted on train rows."""
    return impute.impute_iterative(regime_rows(spark, root), KEY, FEATURES, max_rounds, tol)


def approx_knn_impute(spark: SparkSession, root: str, k: int = 5, n_tables: int = 4,
                      reach: int = 16, seed: int = 42) -> DataFrame:
    """k-nearest-neighbour fill with random-projection candidates, for large universes."""
    return impute.impute_knn_approx(regime_rows(spark, root), KEY, "bar_date", FEATURES, k,
                                    n_tables, reach, seed)


def standardize_from_train(spark: SparkSession, root: str) -> DataFrame:
    return impute.standardize_from_train(impute_from_train(spark, root, "mean"), KEY, FEATURES)


def labelled_train(df: DataFrame) -> DataFrame:
    return df.filter((F.col("split") == "train") & F.col("regime").isNotNull())


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = labelled_train(regime_rows(spark, root)).select(*KEY, "bar_date", "regime")
    return rebalance.class_weights(rows, KEY)


def undersample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    rows = labelled_train(impute_from_train(spark, root, "mean"))
    return rebalance.undersample(rows, KEY, "bar_date", seed=seed)


def smote(spark: SparkSession, root: str, seed: int = 42, strict: bool = False) -> DataFrame:
    """Grow each universe's minority classes to the majority size with SMOTE rows.

    A class with one training row has no neighbour to interpolate towards.
    By default it keeps its single row and the other classes still grow;
    ``strict=True`` fails the job instead. Short universes do have such
    classes, so failing would stop the whole panel for one series.
    """
    rows = labelled_train(impute_from_train(spark, root, "mean")).drop("split")
    return rebalance.smote(rows, KEY, FEATURES, seed=seed, strict=strict)


def adasyn(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Grow minority classes with more synthetic rows where they border other classes."""
    rows = labelled_train(impute_from_train(spark, root, "mean")).drop("split")
    return rebalance.adasyn(rows, KEY, FEATURES, seed=seed)


def smote_enn(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """SMOTE, then drop every row whose three nearest rows are not all of its class."""
    rows = labelled_train(impute_from_train(spark, root, "mean")).drop("split")
    return rebalance.smote_enn(rows, KEY, FEATURES, seed=seed)


def classify_majority(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_majority(regime_rows(spark, root), KEY, "bar_date")


def classify_stratified(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return classify.classify_stratified(regime_rows(spark, root), KEY, "bar_date", seed=seed)


def _logistic_input(spark: SparkSession, root: str, weights: str) -> tuple[DataFrame, str | None]:
    rows = standardize_from_train(spark, root).filter(F.col("regime").isNotNull())
    if weights == "none":
        return rows, None
    if weights != "balanced":
        raise ValueError(f"weights must be 'none' or 'balanced', not {weights!r}")
    w = class_weights(spark, root).select(*KEY, "bar_date", "balanced")
    return rows.join(w, [*KEY, "bar_date"], "left"), "balanced"


def classify_logistic(spark: SparkSession, root: str, c: float = 1.0,
                      weights: str = "none") -> DataFrame:
    """Multinomial logistic regression per universe on standardised features."""
    rows, weight_col = _logistic_input(spark, root, weights)
    return classify.logistic_predictions(rows, KEY, "bar_date", FEATURES, c=c,
                                         weight_col=weight_col)


def _tree_input(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Mean-imputed labelled train rows with class weights, and val / test rows.

    A feature a universe never observes in train stays null after mean
    imputation; trees need a value, so it becomes 0 (no return).
    """
    rows = impute_from_train(spark, root, "mean").fillna(0.0, subset=FEATURES)
    w = class_weights(spark, root).select(*KEY, "bar_date", "balanced", "cost", "crash_weight")
    train = labelled_train(rows).join(w, [*KEY, "bar_date"])
    held_out = rows.filter(F.col("split").isin("val", "test"))
    return train, held_out


def _forest(train: DataFrame, weights: str, num_trees: int = 400, max_depth: int = 30,
            min_instances: int = 1, subset: str = "sqrt", seed: int = 42) -> trees.Forest:
    return trees.fit_forest(train, FEATURES, weight_col=_weight_column(weights),
                            num_trees=num_trees, max_depth=max_depth,
                            min_instances=min_instances, subset=subset, seed=seed)


def classify_forest(spark: SparkSession, root: str, weights: str = "balanced",
                    **settings) -> DataFrame:
    """Weighted random forest over the panel's train rows; val and test probabilities.

    Unless ``settings`` say otherwise, 400 trees grow to a depth of 30.
    """
    train, held_out = _tree_input(spark, root)
    return trees.forest_probabilities(_forest(train, weights, **settings), held_out, FEATURES,
                                      [*KEY, "bar_date", "split"])


def classify_boosted(spark: SparkSession, root: str, weights: str = "none",
                     **settings) -> DataFrame:
    """Boosted trees over the panel's train rows; val and test probabilities of the four classes.

    ``settings`` are those of :class:`boosting.Settings`: 400 rounds of depth
    6 by default, with sampled rows and features and shrunken leaves.
    """
    train, held_out = _tree_input(spark, root)
    chosen = boosting.Settings(weight=_weight_column(weights) or "one", **settings)
    model = boosting.fit_ensemble(train, FEATURES, [*KEY, "bar_date"], chosen)
    return boosting.class_probabilities(held_out, model, [*KEY, "bar_date", "split"])


def binary_crash_detector(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Crash-versus-rest boosted trees weighted by the negative / positive ratio.

    Returns each val and test day's crash score with its actual next-day
    regime, ready for the PR curve and the operating-point search.
    """
    train, held_out = _tree_input(spark, root)
    chosen = boosting.Settings(weight="crash_weight", binary=True, **settings)
    model = boosting.fit_ensemble(train, FEATURES, [*KEY, "bar_date"], chosen)
    keep = [*KEY, "bar_date", "split", "regime"]
    return boosting.stage_probabilities(held_out, model, keep).select(
        *keep, F.col("p")[0].alias("crash_score"))


def shap_importance(spark: SparkSession, root: str, weights: str = "balanced",
                    **settings) -> DataFrame:
    """Mean absolute Tree SHAP per universe, feature and class on test rows.

    Explains the forest of :func:`classify_forest`, fitted with the same
    settings. ``mean_over_classes`` averages a feature's importance over the
    classes.
    """
    train, held_out = _tree_input(spark, root)
    leaves = explain.forest_leaves(spark, _forest(train, weights, **settings), len(FEATURES),
                                   len(REGIME_CLASSES))
    test = held_out.filter(F.col("split") == "test")
    imp = explain.mean_abs_shap(test, leaves, FEATURES, REGIME_CLASSES, KEY)
    mean = F.avg("mean_abs_shap").over(Window.partitionBy(*KEY, "feature"))
    return imp.select(*KEY, "feature", "regime", "mean_abs_shap",
                      mean.alias("mean_over_classes"))


def _weight_column(weights: str) -> str | None:
    if weights == "none":
        return None
    if weights not in ("balanced", "cost", "crash_weight"):
        raise ValueError(f"weights must be none, balanced, cost or crash_weight, not {weights!r}")
    return weights


def coefficient_importance(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _logistic_input(spark, root, "none")
    coefs = classify.logistic_coefficients(rows, KEY, FEATURES)
    return classify.coefficient_importance(coefs, KEY)


def calibrate_classifier(spark: SparkSession, root: str,
                         out_dir: str | None = None) -> DataFrame:
    """Calibrated regime probabilities of the logistic classifier on val and test days.

    Each universe's sigmoids are fitted on its val rows, never on test rows.
    Saves the model (``coefficients`` and ``sigmoids``, read by
    :func:`score_calibrated`) and the test-day ``reliability`` of its crash
    probability before and after calibration under ``out_dir`` (a new folder
    under the shared root by default).
    """
    out_dir = out_dir or run_folder(spark, "calibrated_classifier")
    rows, _ = _logistic_input(spark, root, "none")
    rows.fillna(0.0, subset=FEATURES).write.mode("errorifexists").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    fit_rows = rows.select("*", F.lit(1.0).alias("c"), F.lit("l2").alias("penalty"))
    classify.logistic_coefficients_for(fit_rows, KEY, FEATURES).write.mode(
        "errorifexists").parquet(f"{out_dir}/coefficients")
    keep = [*KEY, "bar_date", "split", "regime"]
    held_out = rows.filter(F.col("split").isin("val", "test"))
    base = classify.score_with_coefficients(
        held_out, spark.read.parquet(f"{out_dir}/coefficients"), KEY, FEATURES, keep)
    val = base.filter((F.col("split") == "val") & F.col("p_crash").isNotNull())
    calibration.fit_class_sigmoids(val, KEY).write.mode("errorifexists").parquet(
        f"{out_dir}/sigmoids")
    scored = score_calibrated(spark, held_out, out_dir, keep)
    before_after = (base.withColumn("stage", F.lit("before")).join(
        scored.select(*KEY).distinct(), KEY, "left_semi")
        .unionByName(scored.withColumn("stage", F.lit("after"))))
    crash = before_after.filter(F.col("split") == "test").select(
        "stage", F.col("p_crash").alias("crash_score"),
        (F.col("regime") == "crash").cast("int").alias("is_crash"))
    detection.reliability_table(crash, ["stage"]).write.mode("errorifexists").parquet(
        f"{out_dir}/reliability")
    return scored.drop("regime")


def score_calibrated(spark: SparkSession, rows: DataFrame, model_dir: str,
                     keep: list[str]) -> DataFrame:
    """Class probabilities of standardised rows from a saved calibrated classifier."""
    base = classify.score_with_coefficients(
        rows, spark.read.parquet(f"{model_dir}/coefficients"), KEY, FEATURES, keep)
    return calibration.calibrated_probabilities(
        base, spark.read.parquet(f"{model_dir}/sigmoids"), KEY, keep)


# ---------------------------------------------------------------- SQL checks

_SPLIT_ROWS_SQL = f"(SELECT {', '.join(OUT_COLUMNS)} FROM {regimes.REGIME_TABLE_WITH_SPLIT_SQL})"
_MEANS = ", ".join(f"avg({c}) FILTER (WHERE split = 'train') AS m_{c}" for c in FEATURES)

# Nulls replaced by the universe's train mean.
IMPUTE_FROM_TRAIN_SQL = f"""
WITH r AS {_SPLIT_ROWS_SQL},
m AS (SELECT universe_id, {_MEANS} FROM r GROUP BY universe_id)
SELECT universe_id, bar_date, split, {', '.join(f'coalesce({c}, m_{c}) AS {c}' for c in FEATURES)}, regime
FROM r JOIN m USING (universe_id)
"""


def _ffill_bfill(c: str) -> str:
    part = "PARTITION BY universe_id, split ORDER BY bar_date"
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED "
            f"PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER ({part} ROWS "
            f"BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), m_{c}) AS {c}")


# Forward then back fill within each split, then the train mean.
IMPUTE_FILL_WITHIN_SPLIT_SQL = f"""
WITH r AS {_SPLIT_ROWS_SQL},
m AS (SELECT universe_id, {_MEANS} FROM r GROUP BY universe_id)
SELECT universe_id, bar_date, split, {', '.join(_ffill_bfill(c) for c in FEATURES)}, regime
FROM r JOIN m USING (universe_id)
"""


def _linear(c: str) -> str:
    part = "PARTITION BY universe_id, split ORDER BY bar_date"
    before = f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    after = f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    pi = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({part} {before})"
    pv = f"last_value({c} IGNORE NULLS) OVER ({part} {before})"
    ni = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({part} {after})"
    nv = f"first_value({c} IGNORE NULLS) OVER ({part} {after})"
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} "
            f"WHEN {pv} IS NOT NULL AND {nv} IS NOT NULL THEN {pv} + ({nv} - {pv}) * (pos - {pi}) / ({ni} - {pi}) "
            f"WHEN {pv} IS NOT NULL THEN {pv} WHEN {nv} IS NOT NULL THEN {nv} ELSE m_{c} END AS {c}")


# Linear interpolation on position within each split, then the train mean.
IMPUTE_LINEAR_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY universe_id, split ORDER BY bar_date) AS pos
           FROM {_SPLIT_ROWS_SQL}),
m AS (SELECT universe_id, {_MEANS} FROM r GROUP BY universe_id)
SELECT universe_id, bar_date, split, {', '.join(_linear(c) for c in FEATURES)}, regime
FROM r JOIN m USING (universe_id)
"""

# Mean-imputed features scaled by train mean and population deviation.
STANDARDIZE_FROM_TRAIN_SQL = f"""
WITH r AS ({IMPUTE_FROM_TRAIN_SQL}),
s AS (SELECT universe_id,
        {', '.join(f"avg({c}) FILTER (WHERE split = 'train') AS mu_{c}, stddev_pop({c}) FILTER (WHERE split = 'train') AS sd_{c}" for c in FEATURES)}
      FROM r GROUP BY universe_id)
SELECT universe_id, bar_date, split,
  {', '.join(f'CASE WHEN sd_{c} > 0 THEN ({c} - mu_{c}) / sd_{c} ELSE {c} - mu_{c} END AS {c}' for c in FEATURES)},
  regime
FROM r JOIN s USING (universe_id)
"""

# Balanced, cost and crash-versus-rest weights of labelled train rows.
CLASS_WEIGHTS_SQL = f"""
WITH r AS (SELECT universe_id, bar_date, regime FROM {_SPLIT_ROWS_SQL}
           WHERE split = 'train' AND regime IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY universe_id) AS n,
        count(*) OVER (PARTITION BY universe_id, regime) AS nc,
        sum((regime = 'crash')::INT) OVER (PARTITION BY universe_id) AS npos FROM r),
k AS (SELECT universe_id, count(DISTINCT regime) AS k FROM r GROUP BY universe_id)
SELECT universe_id, bar_date, regime, n / (k * nc) AS balanced,
  CASE regime WHEN 'crash' THEN 10.0 WHEN 'correction' THEN 3.0 WHEN 'rally' THEN 2.0
              WHEN 'normal' THEN 1.0 END AS cost,
  CASE WHEN regime = 'crash' THEN (n - npos) / greatest(npos, 1) ELSE 1.0 END AS crash_weight
FROM c JOIN k USING (universe_id)
"""

# Majority-class predictions with training class shares.
CLASSIFY_MAJORITY_SQL = f"""
WITH r AS {_SPLIT_ROWS_SQL},
s AS (SELECT universe_id,
        avg((regime = 'crash')::INT) AS p_crash, avg((regime = 'correction')::INT) AS p_correction,
        avg((regime = 'normal')::INT) AS p_normal, avg((regime = 'rally')::INT) AS p_rally
      FROM r WHERE split = 'train' AND regime IS NOT NULL GROUP BY universe_id)
SELECT r.universe_id, r.bar_date, r.split,
  coalesce(['crash', 'correction', 'normal', 'rally'][list_position([p_crash, p_correction, p_normal, p_rally],
     greatest(p_crash, p_correction, p_normal, p_rally))], 'crash') AS predicted,
  coalesce(p_crash, 0) AS p_crash, coalesce(p_correction, 0) AS p_correction,
  coalesce(p_normal, 0) AS p_normal, coalesce(p_rally, 0) AS p_rally
FROM r LEFT JOIN s USING (universe_id) WHERE r.split IN ('val', 'test')
"""
