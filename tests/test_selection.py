"""Model selection: grids rank every configuration, bundles reload identically."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import rebalance
from tidemark.plans import selection as sel


def test_logistic_grid_ranks_every_configuration(spark, odd):
    grid = sel.logistic_grid_search(spark, odd).toPandas()
    assert len(grid) > 0
    for _, g in grid.groupby("universe_id"):
        assert sorted(g["rank"]) == list(range(1, len(sel.classify.LOGISTIC_GRID) + 1))
        best = g[g["rank"] == 1].val_macro_f1.iloc[0]
        assert best == g.val_macro_f1.max()


def test_bundle_reload_scores_identically(spark, odd):
    out = sel.winner_bundle_roundtrip(spark, odd)
    assert out.count() > 0
    assert out.filter(~F.col("identical") | F.col("identical").isNull()).count() == 0


def test_reloaded_forest_scores_identically(spark, odd):
    forest = {"num_trees": 5, "max_depth": 4, "min_instances": 1, "subset": "sqrt"}
    out = sel.winner_bundle_roundtrip(spark, odd, {
        "imputer": "mean", "strategy": "class_weights", "family": "forest",
        "params": json.dumps(forest)})
    assert out.select("family").distinct().collect() == [("forest",)]
    assert out.filter(~F.col("identical") | F.col("identical").isNull()).count() == 0


def test_final_evaluation_writes_all_tables(spark, odd, tmp_path):
    choice = {"imputer": "mean", "strategy": "none", "family": "logistic", "params": "{}"}
    report = sel.final_evaluation(spark, odd, choice, str(tmp_path / "out"))
    tables = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in
              ("report", "per_class", "confusion", "reliability", "importance")}
    assert all(table.count() for table in tables.values())
    assert report.count() == tables["report"].count()
    assert {row.feature for row in tables["importance"].collect()} == set(sel.FEATURES)


def test_reloaded_boosted_winner_with_flags_scores_identically(spark, odd):
    out = sel.winner_bundle_roundtrip(spark, odd, {
        "imputer": "mean+flags", "strategy": "smote", "family": "boosted",
        "params": json.dumps({"rounds": 4, "max_depth": 3})})
    assert out.select("family").distinct().collect() == [("boosted",)]
    assert out.filter(~F.col("identical") | F.col("identical").isNull()).count() == 0


def test_flags_of_a_winner_reach_later_steps(spark, odd, tmp_path):
    rows = [(1, "mean", 0.30), (1, "linear", 0.20), (1, "mean+flags", 0.35),
            (2, "mean", 0.25), (2, "linear", 0.27), (2, "linear+flags", 0.10)]
    scores = spark.createDataFrame(rows, "universe_id long, method string, val_macro_f1 double")
    assert sel.winning_imputer(scores) == "mean+flags"
    assert sel.winning_imputer(scores.filter("method <> 'mean+flags'")) == "mean"
    compared = sel.compare_rebalancers(spark, odd, "mean+flags").toPandas()
    assert set(compared["imputer"]) == {"mean+flags"} and set(compared["strategy"]) == set(sel.REBALANCERS)
    choice = {"imputer": "mean+flags", "strategy": "none", "family": "logistic", "params": "{}"}
    sel.final_evaluation(spark, odd, choice, str(tmp_path / "out"))
    features = {r.feature for r in spark.read.parquet(str(tmp_path / "out" / "importance")).collect()}
    assert features == set(sel.FEATURES + sel.FLAGS)


def _regime_rows(spark, n=80):
    # Made-up returns of one universe; every seventh value is missing.
    rng = np.random.default_rng(2)
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), ("train", "train", "val", "test")[i * 4 // n],
             *(None if (i + j) % 7 == 0 else float(x) for j, x in enumerate(rng.normal(size=8))),
             ("crash", "correction", "normal", "rally")[i % 4]) for i in range(n)]
    return spark.createDataFrame(rows, "universe_id bigint, bar_date date, split string, "
                                 + ", ".join(f"{c} double" for c in sel.FEATURES) + ", regime string")


def test_all_imputers_fill_the_same_regime_rows(spark):
    found = sel.compare_imputers(spark, "/no/tables/are/read", _regime_rows(spark)).toPandas()
    assert sorted(found["rank"]) == list(range(1, 8))
    plain = found[~found.method.str.endswith("+flags")].sort_values("rank")
    assert sorted(plain.method) == sorted(sel.IMPUTERS)
    assert set(found.method) - set(plain.method) == {f"{plain.method.iloc[0]}+flags"}
    assert found.val_macro_f1.between(0, 1).all()


def test_resampled_rows_are_drawn_once(spark, monkeypatch):
    drawn = spark.sparkContext.accumulator(0)
    smote = rebalance.smote

    def counted(*args):
        def count(frames):
            for frame in frames:
                drawn.add(len(frame))
                yield frame

        grown = smote(*args)
        return grown.mapInPandas(count, grown.schema)

    monkeypatch.setattr(rebalance, "smote", counted)
    base = _regime_rows(spark).fillna(0.0)
    assert sel._strategy_predictions(spark, "", base, ("smote",)).count() == 40
    assert drawn.value == 40
