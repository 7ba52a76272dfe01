"""Model selection for the regime classifiers, on chronological holdouts.

Every comparison fits on train rows and scores macro-F1 on validation rows
of each universe; a method's panel score is the mean of its per-universe
scores. The steps chain as in a research workflow: pick an imputer, then a
rebalancer with that imputer, then tune three classifier families on the
data they prepare (:mod:`tidemark.plans.searches`), keep the best, evaluate it
on test and bundle it.

Per-universe fits (logistic regression) run one universe per task for all
configurations at once; tree ensembles are fitted on the pooled panel. Intermediate tables that later steps reuse are checkpointed to the
session's shared folder, which cuts lineage and keeps one computation.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import REGIME_CLASSES
from tidemark.operators import boosting, classify, detection, explain, impute, metrics, rebalance, trees
from tidemark.plans import modeling
from tidemark.session import run_folder, shared_root

KEY = ["universe_id"]
ROW = ["universe_id", "bar_date"]
FEATURES = modeling.FEATURES
FLAGS = [f"was_missing_{c}" for c in FEATURES]
IMPUTERS = ("mean", "median", "ffill", "linear", "knn", "iterative")
REBALANCERS = ("none", "class_weights", "undersample", "smote", "adasyn", "smote_enn",
               "shifts")


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    shared_root(spark)
    return df.checkpoint(eager=True)


# ------------------------------------------------------------------ imputers


def imputed(spark: SparkSession, root: str, method: str,
            rows: DataFrame | None = None) -> DataFrame:
    """Regime rows with splits, filled by one of :data:`IMPUTERS`.

    ``<method>+flags`` adds eight 0/1 features that mark what was missing.
    ``rows`` are the regime rows, if they are there already.
    """
    rows = modeling.regime_rows(spark, root) if rows is None else rows
    if method.endswith("+flags"):
        flags = impute.missing_flags(rows.select(*ROW, *FEATURES), {c: c for c in FEATURES})
        filled = imputed(spark, root, method.removesuffix("+flags"), rows)
        return filled.join(flags.select(*ROW, *(F.col(c).cast("double").alias(c) for c in FLAGS)), ROW)
    if method in ("mean", "median"):
        return impute.impute_from_train(rows, KEY, FEATURES, method)
    if method == "ffill":
        return impute.impute_fill_within_split(rows, KEY, "bar_date", FEATURES)
    if method == "linear":
        return impute.impute_linear(rows, KEY, "bar_date", FEATURES)
    if method == "knn":
        return impute.impute_knn(rows, KEY, "bar_date", FEATURES)
    if method == "iterative":
        return impute.impute_iterative(rows, KEY, FEATURES)
    raise ValueError(f"unknown imputer {method!r}; use one of {IMPUTERS}")


def feature_columns(rows: DataFrame) -> list[str]:
    """The features that prepared rows have: with or without missing flags."""
    return [c for c in FEATURES + FLAGS if c in rows.columns]


def _val_macro_f1(preds: DataFrame, truth: DataFrame, group: list[str]) -> DataFrame:
    """Macro-F1 over labelled validation rows per ``group``."""
    val = preds.filter(F.col("split") == "val").join(truth, ROW)
    return (val.filter(F.col("regime").isNotNull()).groupBy(*group)
            .agg(detection.macro_f1_columns(F.col("regime"), F.col("predicted"))
                 .alias("val_macro_f1")))


def _ranked(scores: DataFrame, group: list[str], order: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group)
                               .orderBy(F.col("val_macro_f1").desc_nulls_last(), order))
    return scores.withColumn("rank", rank)


def _truth(spark: SparkSession, root: str) -> DataFrame:
    return modeling.regime_rows(spark, root).select(*ROW, "regime")


def _balanced_logistic(rows: DataFrame, keys: list[str], features: list[str],
                       weights: DataFrame) -> DataFrame:
    scaled = impute.standardize_from_train(rows, keys, features)
    fit_rows = scaled.filter(F.col("regime").isNotNull()).join(weights, ROW, "left")
    return classify.logistic_predictions(fit_rows, keys, "bar_date", features,
                                         weight_col="balanced")


def compare_imputers(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Val macro-F1 of a balanced logistic model per universe and imputer.

    Then the best imputer of each universe is retried with eight 0/1 flags
    marking which features were missing, as ``<method>+flags``. ``rank``
    orders methods within a universe (1 = best). The regime rows (``rows``, if
    given) are worked out once and filled by one method after the other, so an
    executor never holds the sorts and Python processes of all methods at once.
    """
    keys = [*KEY, "method"]
    rows = checkpointed(spark, modeling.regime_rows(spark, root)) if rows is None else rows
    variants = None
    for m in IMPUTERS:
        v = checkpointed(spark, imputed(spark, root, m, rows).withColumn("method", F.lit(m)))
        variants = v if variants is None else variants.unionByName(v)
    one = variants.filter(F.col("method") == IMPUTERS[0])
    labelled = one.filter((F.col("split") == "train") & F.col("regime").isNotNull())
    weights = rebalance.class_weights(labelled.select(*ROW, "regime"), KEY).select(
        *ROW, "balanced")
    truth = one.select(*ROW, "regime")
    scores = checkpointed(spark, _val_macro_f1(
        _balanced_logistic(variants, keys, FEATURES, weights), truth, keys))
    best = (_ranked(scores, KEY, "method").filter(F.col("rank") == 1)
            .select(*KEY, "method"))
    flags = impute.missing_flags(rows.select(*ROW, *FEATURES),
                                 {c: c for c in FEATURES}).select(*ROW, *FLAGS)
    flagged = (variants.join(best, keys).join(flags, ROW)
               .withColumn("method", F.concat("method", F.lit("+flags"))))
    for f in FLAGS:
        flagged = flagged.withColumn(f, F.col(f).cast("double"))
    retry = _val_macro_f1(_balanced_logistic(flagged, keys, FEATURES + FLAGS, weights),
                          truth, keys)
    return _ranked(scores.unionByName(retry), KEY, "method").select(
        *KEY, "method", "val_macro_f1", "rank")


def panel_winner(scores: DataFrame, column: str) -> str:
    """The method with the highest mean per-universe score (one small row)."""
    row = (scores.groupBy(column).agg(F.avg("val_macro_f1").alias("s"))
           .orderBy(F.col("s").desc_nulls_last(), column).first())
    return row[column]


def winning_imputer(scores: DataFrame) -> str:
    """The panel winner of :func:`compare_imputers`, with missing flags if they help it.

    Every universe retries only its own best method with flags. So the best
    method without flags is found first; it gets them if, over the universes
    that tried them, flags raise the mean score.
    """
    scores = checkpointed(scores.sparkSession, scores)
    plain = panel_winner(scores.filter(~F.col("method").endswith("+flags")), "method")
    both = (scores.filter(F.col("method").endswith("+flags"))
            .select(*KEY, F.regexp_replace("method", "[+]flags$", "").alias("method"),
                    F.col("val_macro_f1").alias("flagged"))
            .join(scores, [*KEY, "method"]).filter(F.col("method") == plain))
    gain = both.agg(F.avg(F.col("flagged") - F.col("val_macro_f1"))).first()[0]
    return f"{plain}+flags" if gain is not None and gain > 0 else plain


# --------------------------------------------------------------- rebalancers


def training_rows(spark: SparkSession, root: str, base: DataFrame,
                  strategy: str) -> tuple[DataFrame, str | None]:
    """Labelled train rows prepared by ``strategy`` and the weight column to fit with."""
    train = base.filter((F.col("split") == "train") & F.col("regime").isNotNull())
    features = feature_columns(base)
    cols = [*KEY, "bar_date", "split", *features, "regime"]
    if strategy in ("none", "shifts"):
        return train.select(*cols), None
    if strategy == "class_weights":
        return rebalance.class_weights(train.select(*cols), KEY), "balanced"
    if strategy == "undersample":
        return rebalance.undersample(train.select(*cols), KEY, "bar_date"), None
    resamplers = {"smote": rebalance.smote, "adasyn": rebalance.adasyn,
                  "smote_enn": rebalance.smote_enn}
    if strategy in resamplers:
        grown = resamplers[strategy](train.select(*cols).drop("split"), KEY, features)
        return grown.drop("synthetic").withColumn("split", F.lit("train")).select(*cols), None
    raise ValueError(f"unknown rebalancer {strategy!r}; use one of {REBALANCERS}")


def _strategy_predictions(spark: SparkSession, root: str, base: DataFrame,
                          strategies: tuple[str, ...]) -> DataFrame:
    """Logistic val / test predictions per (universe, strategy), fitted per strategy."""
    keys = [*KEY, "strategy"]
    features = feature_columns(base)
    held_out = base.filter(F.col("split").isin("val", "test")).select(
        *KEY, "bar_date", "split", *features, "regime")
    parts = None
    for s in strategies:
        train, weight = training_rows(spark, root, base, s)
        train = train.withColumn("w", F.col(weight) if weight else F.lit(1.0)).select(
            *KEY, "bar_date", "split", *features, "regime", "w")
        # Scaling and fitting both read the rows, which cost much more to draw than to keep.
        rows = checkpointed(spark, train).unionByName(held_out.withColumn("w", F.lit(1.0))) \
            .withColumn("strategy", F.lit(s))
        parts = rows if parts is None else parts.unionByName(rows)
    scaled = impute.standardize_from_train(parts, keys, features)
    return classify.logistic_predictions(scaled, keys, "bar_date", features, weight_col="w")


def compare_rebalancers(spark: SparkSession, root: str, imputer: str | None = None) -> DataFrame:
    """Val macro-F1 per universe of seven ways to handle the rare classes.

    Strategies: none, balanced class weights, undersampling, SMOTE, ADASYN,
    SMOTE-ENN, and class shifts (tuned on the untouched model's validation
    probabilities and scored on the same rows). The imputer defaults to the
    panel winner of :func:`compare_imputers`.
    """
    rows = checkpointed(spark, modeling.regime_rows(spark, root))
    imputer = imputer or winning_imputer(compare_imputers(spark, root, rows))
    base = checkpointed(spark, imputed(spark, root, imputer, rows))
    fitted = [s for s in REBALANCERS if s != "shifts"]
    preds = checkpointed(spark, _strategy_predictions(spark, root, base, tuple(fitted)))
    truth = rows.select(*ROW, "regime")
    scores = _val_macro_f1(preds, truth, [*KEY, "strategy"])
    untouched = (preds.filter((F.col("strategy") == "none") & (F.col("split") == "val"))
                 .join(truth, ROW).filter(F.col("regime").isNotNull())
                 .select(*KEY, F.col("regime").alias("label"),
                         F.array(*[F.col(c) for c in classify.PROB_COLUMNS])
                         .alias("class_probs")))
    shifted = (detection.tune_class_shifts(untouched, KEY)
               .select(*KEY, F.lit("shifts").alias("strategy"),
                       F.col("best_macro_f1").alias("val_macro_f1")))
    out = _ranked(scores.unionByName(shifted), KEY, "strategy")
    return out.select(*KEY, F.lit(imputer).alias("imputer"), "strategy", "val_macro_f1", "rank")


# ------------------------------------------------------------------ searches


def prepare_rows(spark: SparkSession, root: str, imputer: str,
              strategy: str) -> tuple[DataFrame, DataFrame, str | None]:
    """Train rows (prepared by ``strategy``) and val / test rows, all filled."""
    base = checkpointed(spark, imputed(spark, root, imputer).fillna(0.0, subset=FEATURES))
    train, weight = training_rows(spark, root, base, strategy)
    held_out = base.filter(F.col("split").isin("val", "test"))
    return train, held_out, weight


def _fitted_truth(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Actual classes of the universes with train rows, where every family has a fit."""
    return held_out.select(*ROW, "regime").join(train.select(*KEY).distinct(), KEY, "left_semi")


def _scaled_rows(train: DataFrame, held_out: DataFrame, weight: str | None) -> DataFrame:
    """Train rows with their weight as ``w`` and held-out rows, scaled by the train rows."""
    features = feature_columns(held_out)
    columns = [*KEY, "bar_date", "split", *features, "regime", "w"]
    rows = (train.withColumn("w", F.col(weight) if weight else F.lit(1.0)).select(*columns)
            .unionByName(held_out.withColumn("w", F.lit(1.0)).select(*columns)))
    return impute.standardize_from_train(rows, KEY, features)


def logistic_grid_search(spark: SparkSession, root: str, imputer: str = "mean",
                         strategy: str = "class_weights", prepared=None) -> DataFrame:
    """Val macro-F1 of every (C, penalty) per universe; rank 1 is kept."""
    train, held_out, weight = prepared or prepare_rows(spark, root, imputer, strategy)
    features = feature_columns(held_out)
    preds = classify.logistic_grid_predictions(_scaled_rows(train, held_out, weight), KEY,
                                               "bar_date", features, weight_col="w")
    truth = _fitted_truth(train, held_out)
    scores = _val_macro_f1(preds, truth, [*KEY, "c", "penalty"])
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(
        F.col("val_macro_f1").desc_nulls_last(), "c", F.col("penalty").desc()))
    return scores.withColumn("rank", rank).select(*KEY, "c", "penalty", "val_macro_f1", "rank")


def fit_tree_model(trial: dict, train: DataFrame, weight: str | None,
                   seed: int = 42) -> trees.Forest | boosting.Ensembles:
    """The fitted forest or boosted ensemble of a trial's settings."""
    features = feature_columns(train)
    settings = {k: v for k, v in trial.items() if k not in ("family", "trial")}
    if trial["family"] == "forest":
        return trees.fit_forest(train, features, weight_col=weight, seed=seed, **settings)
    return boosting.fit_ensemble(train.withColumn("balanced", F.col(weight) if weight else F.lit(1.0)),
                                 features, ROW, boosting.Settings(
                                     **settings | {"weight": "balanced", "seed": seed}))


def tree_scores(model: trees.Forest | boosting.Ensembles, held_out: DataFrame) -> DataFrame:
    keep = [*KEY, "bar_date", "split"]
    if isinstance(model, boosting.Ensembles):
        return boosting.class_probabilities(held_out, model, keep)
    return trees.forest_probabilities(model, held_out, feature_columns(held_out), keep)


# ------------------------------------------------------------------ selection


def choose_methods(spark: SparkSession, root: str) -> tuple[str, str]:
    """Panel winners: the imputer, then the rebalancer with that imputer."""
    imp = winning_imputer(compare_imputers(spark, root))
    reb = panel_winner(compare_rebalancers(spark, root, imp), "strategy")
    return imp, reb


DEFAULT_FOREST = {"num_trees": 400, "max_depth": 30, "min_instances": 1, "subset": "sqrt"}


def default_choice(spark: SparkSession, root: str, imputer: str = "mean",
                   strategy: str = "class_weights") -> dict:
    """The better of two models that need no long search, by mean validation macro-F1.

    The best logistic model of the grid competes with the default forest, in
    the form of a chosen row of :func:`searches.select_classifier`.
    """
    train, held_out, weight = prepare_rows(spark, root, imputer, strategy)
    train = checkpointed(spark, train)
    grid = logistic_grid_search(spark, root, prepared=(train, held_out, weight))
    choices = [{"imputer": imputer, "strategy": strategy, "family": family, "params": params}
               for family, params in (("logistic", "{}"), ("forest", json.dumps(DEFAULT_FOREST)))]
    forest = tree_scores(fit_tree_model(_trial(choices[1]), train, weight), held_out)
    scores = [table.agg(F.avg("val_macro_f1")).first()[0] or 0.0 for table in (
        grid.filter(F.col("rank") == 1),
        _val_macro_f1(forest, _fitted_truth(train, held_out), KEY))]
    return choices[int(scores[1] > scores[0])]


def _chosen_predictions(spark: SparkSession, root: str, choice, seed: int = 42,
                        prepared=None, best: DataFrame | None = None) -> DataFrame:
    """Val and test predictions of the chosen family, refitted on train rows."""
    prepared = prepared or prepare_rows(spark, root, choice["imputer"], choice["strategy"])
    train, held_out, weight = prepared
    if choice["family"] == "logistic":
        if best is None:
            grid = logistic_grid_search(spark, root, choice["imputer"], choice["strategy"],
                                        prepared)
            best = grid.filter(F.col("rank") == 1).select(*KEY, "c", "penalty")
        preds = classify.logistic_grid_predictions(
            _scaled_rows(train, held_out, weight), KEY, "bar_date", feature_columns(held_out),
            weight_col="w")
        return preds.join(best, [*KEY, "c", "penalty"]).drop("c", "penalty")
    return tree_scores(fit_tree_model(_trial(choice), train, weight, seed), held_out)


def _trial(choice: dict) -> dict:
    return {"family": choice["family"], **json.loads(choice["params"])}


def final_evaluation(spark: SparkSession, root: str, choice: dict | None = None,
                     out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Test-split report of the chosen classifier per universe.

    Macro-F1, balanced accuracy, MCC, G-mean, accuracy and per-class recall.
    The report, the per-class table, confusion counts, reliability and
    feature importance are all written under ``out_dir``. ``choice`` is the
    chosen row of :func:`searches.select_classifier`, or that of
    :func:`default_choice` if it is not given.
    """
    choice = choice or default_choice(spark, root)
    out_dir = out_dir or run_folder(spark, "final_evaluation")
    for name, table in evaluation_tables(spark, root, choice, seed).items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/report")


def _importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance per feature of a saved model: coefficient size, or mean absolute Tree SHAP."""
    methods = _methods(spark, folder)
    features = methods["features"]
    if methods["family"] == "logistic":
        coefs = spark.read.parquet(f"{folder}/coefficients").filter(F.col("feature").isin(features))
        return coefs.groupBy("feature").agg(F.avg(F.abs("coef")).alias("importance"))
    model, n = _load_model(spark, folder, methods), len(REGIME_CLASSES)
    leaves = (explain.boosted_leaves(model, n) if isinstance(model, boosting.Ensembles)
              else explain.forest_leaves(spark, model, len(features), n))
    test = spark.read.parquet(f"{folder}/held_out").filter(F.col("split") == "test")
    return explain.mean_abs_shap(test, leaves, features, REGIME_CLASSES, []).groupBy("feature").agg(
        F.avg("mean_abs_shap").alias("importance"))


def evaluation_tables(spark: SparkSession, root: str, choice: dict,
                      seed: int = 42) -> dict[str, DataFrame]:
    """The five tables of :func:`final_evaluation`, from one fit of the chosen model."""
    folder = run_folder(spark, "evaluated_model")
    save_bundle(spark, root, folder, choice, seed=seed)
    preds = checkpointed(spark, score_bundle(spark, folder))
    test = (preds.filter(F.col("split") == "test").join(_truth(spark, root), ROW)
            .filter(F.col("regime").isNotNull()).withColumnRenamed("regime", "actual"))
    confusion = metrics.confusion_counts(test, KEY)
    label = F.lit(choice["family"]).alias("family")
    crash_rows = test.select(*KEY, F.col("p_crash").alias("crash_score"),
                             (F.col("actual") == "crash").cast("int").alias("is_crash"))
    return {
        "report": metrics.classification_report(confusion, KEY).select(label, "*"),
        "per_class": metrics.per_class_metrics(confusion, KEY).select(label, "*"),
        "confusion": confusion.select(label, "*"),
        "reliability": detection.reliability_table(crash_rows, KEY, "crash_score",
                                                   "is_crash").select(label, "*"),
        "importance": _importance(spark, folder).select(label, "*"),
    }


# ------------------------------------------------------------------- bundle


def save_bundle(spark: SparkSession, root: str, folder: str, choice: dict, prepared=None,
                best: DataFrame | None = None, seed: int = 42) -> dict:
    """Fit the chosen model and save it with its methods and held-out data.

    The bundle holds ``methods`` (the choice, as JSON text), ``held_out``
    (prepared val and test rows) and the model: for a logistic winner its
    ``coefficients`` (per universe, class and feature, the intercept as
    feature ``intercept``) and train ``scaling`` statistics, for a tree
    winner the folder ``model``.
    """
    imputer, strategy = choice["imputer"], choice["strategy"]
    prepared = prepared or prepare_rows(spark, root, imputer, strategy)
    train, held_out, weight = prepared
    features = feature_columns(held_out)
    methods = {"imputer": imputer, "strategy": strategy, "family": choice["family"],
               "params": choice["params"], "features": features, "classes": list(REGIME_CLASSES)}
    held_out.write.parquet(os.path.join(folder, "held_out"))
    if choice["family"] != "logistic":
        model = fit_tree_model(_trial(choice), train, weight, seed)
        model.save(os.path.join(folder, "model"))
        return _write_methods(spark, folder, methods)
    if best is None:
        grid = logistic_grid_search(spark, root, imputer, strategy, prepared)
        best = grid.filter(F.col("rank") == 1).select(*KEY, "c", "penalty")
    w = F.col(weight) if weight else F.lit(1.0)
    fit_rows = train.withColumn("w", w).select(*KEY, "bar_date", "split", *features, "regime",
                                               "w")
    stats = fit_rows.groupBy(*KEY).agg(
        *[F.avg(c).alias(f"mu_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in features])
    scaled = classify.scale_with(fit_rows, stats, KEY, features)
    coefs = classify.logistic_coefficients_for(scaled.join(best, KEY), KEY, features,
                                               weight_col="w")
    coefs.write.parquet(os.path.join(folder, "coefficients"))
    stats.write.parquet(os.path.join(folder, "scaling"))
    return _write_methods(spark, folder, methods)


def _write_methods(spark: SparkSession, folder: str, methods: dict) -> dict:
    spark.createDataFrame([(json.dumps(methods),)], "value string").coalesce(1).write.text(
        os.path.join(folder, "methods"))
    return methods


def _methods(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(os.path.join(folder, "methods")).first()["value"])


def _load_model(spark: SparkSession, folder: str, methods: dict) -> trees.Forest | boosting.Ensembles:
    path = os.path.join(folder, "model")
    if methods["family"] == "boosted":
        return boosting.Ensembles.load(spark, path)
    return trees.Forest.load(spark, path)


def score_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a bundle and score its held-out rows; nothing is refitted."""
    methods = _methods(spark, folder)
    feats = methods["features"]
    held_out = spark.read.parquet(os.path.join(folder, "held_out"))
    if methods["family"] != "logistic":
        return tree_scores(_load_model(spark, folder, methods), held_out)
    stats = spark.read.parquet(os.path.join(folder, "scaling"))
    coefs = spark.read.parquet(os.path.join(folder, "coefficients"))
    scaled = classify.scale_with(held_out, stats, KEY, feats)
    return classify.score_with_coefficients(scaled, coefs, KEY, feats,
                                            [*KEY, "bar_date", "split"])


def winner_bundle_roundtrip(spark: SparkSession, root: str,
                            choice: dict | None = None) -> DataFrame:
    """Save the winning model bundle, reload it, and score held-out rows both ways.

    ``choice`` is the chosen row of :func:`searches.select_classifier`, or that of
    :func:`default_choice` if it is not given. One row per val and test day
    with the in-session and reloaded predictions and the largest probability
    difference; ``identical`` is true when the reloaded bundle reproduces the
    scores.
    """
    choice = choice or default_choice(spark, root)
    folder = run_folder(spark, "winner_bundle")
    train, held_out, weight = prepare_rows(spark, root, choice["imputer"], choice["strategy"])
    prepared = (checkpointed(spark, train), held_out, weight)
    best = None
    if choice["family"] == "logistic":
        best = checkpointed(spark, logistic_grid_search(spark, root, prepared=prepared).filter(
            F.col("rank") == 1).select(*KEY, "c", "penalty"))
    save_bundle(spark, root, folder, choice, prepared, best)
    live = _chosen_predictions(spark, root, choice, prepared=prepared, best=best)
    again = score_bundle(spark, folder)
    probs = classify.PROB_COLUMNS
    a = live.select(*KEY, "bar_date", "split", "predicted", *probs)
    b = again.select(*KEY, "bar_date", *[F.col(c).alias(f"{c}_reloaded") for c in
                                         ["predicted", *probs]])
    diff = F.greatest(*[F.abs(F.col(c) - F.col(f"{c}_reloaded")) for c in probs])
    return (a.join(b, ROW, "left")
            .select(*KEY, "bar_date", F.lit(choice["family"]).alias("family"), "split", "predicted", "predicted_reloaded",
                    diff.alias("max_prob_diff"),
                    ((F.col("predicted") == F.col("predicted_reloaded"))
                     & (diff < 1e-9)).alias("identical")))
