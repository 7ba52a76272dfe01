import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import impute, rebalance
from tidemark.plans import modeling as md
from tests.oracle import assert_same

KEY = ["universe_id", "bar_date"]
CASES = [
    ("impute_from_train", md.IMPUTE_FROM_TRAIN_SQL),
    ("impute_fill_within_split", md.IMPUTE_FILL_WITHIN_SPLIT_SQL),
    ("impute_linear", md.IMPUTE_LINEAR_SQL),
    ("standardize_from_train", md.STANDARDIZE_FROM_TRAIN_SQL),
    ("class_weights", md.CLASS_WEIGHTS_SQL),
    ("classify_majority", md.CLASSIFY_MAJORITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_modeling_jobs_match_sql(spark, odd, name, sql):
    assert assert_same(getattr(md, name)(spark, odd), sql, odd, KEY) > 0


def _series(spark, values, split="val"):
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=3 * i), split, v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "universe_id bigint, bar_date date, split string, x double")


def test_linear_and_fill_examples(spark):
    df = _series(spark, [None, 1.0, None, None, 7.0, None])
    lin = [r.x for r in impute.impute_linear(df, ["universe_id"], "bar_date", ["x"])
           .orderBy("bar_date").collect()]
    assert lin == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]
    ff = [r.x for r in impute.impute_fill_within_split(df, ["universe_id"], "bar_date", ["x"])
          .orderBy("bar_date").collect()]
    assert ff == [1.0, 1.0, 1.0, 1.0, 7.0, 7.0]


def test_train_median_of_even_count(spark):
    df = _series(spark, [1.0, 2.0, 4.0, 8.0], "train").unionByName(_series(spark, [None], "val"))
    got = impute.impute_from_train(df, ["universe_id"], ["x"], "median").filter("split = 'val'")
    assert got.first().x == 3.0


def test_balanced_weights_example(spark):
    labels = ["crash"] * 2 + ["correction"] * 2 + ["normal"] * 4 + ["rally"] * 2
    df = spark.createDataFrame([(1, i, c) for i, c in enumerate(labels)],
                               "universe_id bigint, d int, regime string")
    got = {r.regime: r.balanced for r in rebalance.class_weights(df, ["universe_id"]).collect()}
    assert got == {"crash": 1.25, "correction": 1.25, "normal": 0.625, "rally": 1.25}


def test_unknown_class_cost_fails(spark):
    df = spark.createDataFrame([(1, 0, "boom")], "universe_id bigint, d int, regime string")
    with pytest.raises(Exception):
        rebalance.class_weights(df, ["universe_id"]).collect()


def test_knn_matches_brute_force():
    rng = np.random.default_rng(11)
    n, feats = 60, ["a", "b", "c"]
    x = rng.normal(size=(n, 3))
    x[rng.random((n, 3)) < 0.2] = np.nan
    pdf = pd.DataFrame(x, columns=feats)
    pdf["bar_date"] = pd.date_range("2020-01-01", periods=n)
    pdf["split"] = ["train"] * 40 + ["val"] * 20
    got = impute.knn_fill_frame(pdf, feats, "bar_date", k=5)
    donors = pdf[pdf.split == "train"]
    for i in range(n):
        for j, f in enumerate(feats):
            if not np.isnan(x[i, j]):
                assert got.loc[i, f] == x[i, j]
                continue
            cands = []
            for t, drow in donors.iterrows():
                if np.isnan(drow[f]):
                    continue
                shared = [g for g in feats if not np.isnan(x[i, feats.index(g)])
                          and not np.isnan(drow[g])]
                if not shared:
                    continue
                ss = sum((x[i, feats.index(g)] - drow[g]) ** 2 for g in shared)
                cands.append((np.sqrt(3 / len(shared) * ss), t, drow[f]))
            cands.sort(key=lambda c: (c[0], c[1]))
            want = np.mean([c[2] for c in cands[:5]]) if cands else donors[f].mean()
            assert abs(got.loc[i, f] - want) < 1e-12


def test_knn_job_fills_every_value(spark, odd):
    out = md.impute_knn(spark, odd)
    base = md.impute_from_train(spark, odd)
    assert out.count() == base.count()
    nulls = out.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in md.FEATURES])
    assert sum(nulls.first()) == sum(base.select(*[
        F.sum(F.col(c).isNull().cast("int")).alias(c) for c in md.FEATURES]).first())


def test_logistic_job_probabilities(spark, odd):
    out = md.classify_logistic(spark, odd).toPandas()
    assert len(out) > 0
    total = out[["p_crash", "p_correction", "p_normal", "p_rally"]].sum(axis=1)
    assert np.allclose(total, 1.0)
    imp = md.coefficient_importance(spark, odd).toPandas()
    assert (imp.importance >= 0).all()


def test_undersample_balances_classes(spark, odd):
    out = md.undersample(spark, odd).toPandas()
    counts = out.groupby(["universe_id", "regime"]).size().groupby("universe_id").nunique()
    assert (counts == 1).all()
    assert out.duplicated(["universe_id", "bar_date"]).sum() == 0
    assert set(out.split) == {"train"}


def test_smote_grows_minority_classes(spark, sf001):
    out = md.smote(spark, sf001).toPandas()
    orig = out[~out.synthetic].groupby(["universe_id", "regime"]).size()
    sizes = out.groupby(["universe_id", "regime"]).size()
    for (uid, cls), n in sizes.items():
        target = orig.loc[uid].max()
        assert n == (orig.loc[(uid, cls)] if orig.loc[(uid, cls)] == 1 else target)
    synth = out[out.synthetic]
    assert synth.bar_date.isna().all() and len(synth) > 0


def test_smote_rows_lie_between_neighbours():
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(30, 2)), columns=["a", "b"])
    pdf["universe_id"] = 1
    pdf["regime"] = ["normal"] * 20 + ["crash"] * 10
    out = rebalance.smote_frame(pdf, ["a", "b"], "regime", ["universe_id"], seed=1)
    crash = pdf[pdf.regime == "crash"][["a", "b"]].to_numpy()
    nbrs = rebalance.nearest_same_class(crash, 5)
    for row in out[out.synthetic][["a", "b"]].to_numpy():
        ok = False
        for i in range(len(crash)):
            for j in nbrs[i]:
                d = crash[j] - crash[i]
                u = np.dot(row - crash[i], d) / np.dot(d, d)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(crash[i] + u * d, row):
                    ok = True
        assert ok
    assert (out.regime == "crash").sum() == 20


def test_smote_strict_fails_on_single_row_class():
    pdf = pd.DataFrame({"a": [0.0, 1.0, 2.0], "universe_id": 1,
                        "regime": ["normal", "normal", "crash"]})
    with pytest.raises(ValueError):
        rebalance.smote_frame(pdf, ["a"], "regime", ["universe_id"], seed=1, strict=True)


def test_adasyn_and_smote_enn(spark, sf001):
    ada = md.adasyn(spark, sf001).toPandas()
    orig = ada[~ada.synthetic]
    synth = ada[ada.synthetic]
    assert len(synth) > 0 and synth.bar_date.isna().all()
    # Synthetic rows only grow classes below the universe's largest class.
    for uid, g in orig.groupby("universe_id"):
        biggest = g.regime.value_counts().idxmax()
        assert biggest not in set(synth[synth.universe_id == uid].regime)
    # SMOTE-ENN equals SMOTE followed by a brute-force edit on the same draws.
    enn = md.smote_enn(spark, sf001).toPandas()
    rows = md.labelled_train(md.impute_from_train(spark, sf001, "mean")).drop("split").toPandas()
    for uid, g in rows.groupby("universe_id"):
        grown = rebalance.smote_frame(g.reset_index(drop=True), md.FEATURES, "regime",
                                      ["universe_id"], 42, 5)
        xs = np.nan_to_num(grown[md.FEATURES].to_numpy(dtype=float))
        ys = grown.regime.to_numpy()
        d = ((xs[:, None, :] - xs[None, :, :]) ** 2).sum(axis=2)
        np.fill_diagonal(d, np.inf)
        nn = np.argsort(d, axis=1, kind="stable")[:, :3]
        keep = (ys[nn] == ys[:, None]).all(axis=1)
        got = enn[enn.universe_id == uid]
        assert len(got) == keep.sum()
        assert sorted(got.regime) == sorted(ys[keep])


def test_edited_neighbours_rule():
    pdf = pd.DataFrame({"a": [0.0, 0.1, 0.2, 0.3, 5.0, 5.1, 5.2, 0.35],
                        "regime": ["normal"] * 4 + ["rally"] * 4})
    kept = rebalance.edited_nearest_neighbours(pdf, ["a"], "regime", k=2)
    assert list(kept.index) == [0, 1, 2, 4, 5, 6]


def test_iterative_recovers_linear_relation():
    rng = np.random.default_rng(5)
    a = rng.normal(size=400)
    b = 2.0 * a + 0.5 + rng.normal(scale=0.01, size=400)
    pdf = pd.DataFrame({"split": ["train"] * 300 + ["val"] * 100, "a": a, "b": b})
    holes = rng.random(400) < 0.2
    pdf.loc[holes, "b"] = np.nan
    out = impute.iterative_fill_frame(pdf, ["a", "b"])
    assert np.allclose(out.loc[holes, "b"], 2.0 * a[holes] + 0.5, atol=0.05)
    assert out.loc[~holes, "b"].equals(pdf.loc[~holes, "b"])


def test_iterative_and_approx_jobs_fill_everything(spark, odd):
    for job in (md.impute_iterative, md.approx_knn_impute):
        out = job(spark, odd).toPandas()
        base = md.regime_rows(spark, odd).toPandas()
        assert len(out) == len(base)
        merged = base.merge(out, on=["universe_id", "bar_date"], suffixes=("", "_f"))
        for c in md.FEATURES:
            present = merged[c].notna()
            assert (merged.loc[present, c] == merged.loc[present, c + "_f"]).all()


def test_approx_knn_equals_exact_when_reach_covers_all(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(60):
        v = rng.normal(size=3).tolist()
        if i % 7 == 3:
            v[i % 3] = None
        rows.append((1, dt.date(2020, 1, 1) + dt.timedelta(days=i),
                     "train" if i < 45 else "val", *v))
    df = spark.createDataFrame(rows, "universe_id bigint, bar_date date, split string, "
                                     "a double, b double, c double")
    exact = impute.impute_knn(df, ["universe_id"], "bar_date", ["a", "b", "c"], 5)
    approx = impute.impute_knn_approx(df, ["universe_id"], "bar_date", ["a", "b", "c"], 5,
                                      n_tables=1, reach=100)
    e = exact.orderBy("bar_date").toPandas()
    a = approx.orderBy("bar_date").toPandas()
    assert np.allclose(e[["a", "b", "c"]].to_numpy(), a[["a", "b", "c"]].to_numpy())


def test_approx_knn_shuffles_no_candidates(spark):
    df = spark.range(100).selectExpr("id % 2 AS universe_id", "date_add(DATE'2020-01-01', int(id)) AS bar_date",
                                     "if(id < 70, 'train', 'val') AS split",
                                     "if(id % 7 = 3, NULL, sin(id)) AS a", "cos(id) AS b")
    approx = impute.impute_knn_approx(df, ["universe_id"], "bar_date", ["a", "b"])
    plan = approx._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "collect_list" not in plan
    assert approx.where("a IS NULL").count() == 0


def test_resampling_ignores_row_order():
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"universe_id": 1, "bar_date": pd.date_range("2020-01-01", periods=60),
                        "a": rng.normal(size=60), "b": rng.normal(size=60),
                        "regime": rng.choice(["crash", "normal", "normal", "rally"], size=60)})
    shuffled = pdf.sample(frac=1.0, random_state=3)
    for fn in (rebalance.smote_frame, rebalance.adasyn_frame):
        a = fn(pdf, ["a", "b"], "regime", ["universe_id"], 42)
        b = fn(shuffled, ["a", "b"], "regime", ["universe_id"], 42)
        assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
