"""Per-horizon refits: baselines against SQL, and a regression that never sees held-out targets."""

import numpy as np

from tests.oracle import assert_same
from tidemark.plans import horizon_study


def test_baselines_match_sql_and_every_horizon_is_refitted(spark, sf0001, tmp_path):
    found = horizon_study.horizon_refit_study(spark, sf0001, str(tmp_path / "study")).persist()
    key = ["ticker", "horizon", "model", "split"]
    assert_same(found.filter("model <> 'sequence'"), horizon_study.HORIZON_BASELINES_SQL, sf0001, key)
    assert {r[0] for r in found.filter("model = 'sequence'").select("horizon").distinct().collect()} == {
        1, 5, 30}
    wide = spark.read.parquet(str(tmp_path / "study" / "by_horizon"))
    assert set(wide.columns) == {"split", "model", "1", "5", "30"} and wide.count() == 10


def test_regression_learns_from_train_targets_alone(spark):
    # Made-up series: the target is a fixed mix of the regressors, but nonsense after the train rows.
    draw = np.random.default_rng(3)
    x = np.column_stack([np.ones(100), draw.normal(size=(100, 5))])
    mix = np.array([0.5, 1.0, -2.0, 0.0, 0.3, 0.1])
    splits = ["train"] * 70 + ["val"] * 15 + ["test"] * 15
    rows = [("A", 5, i, 1.0, float(x[i] @ mix) if i < 65 else 1e9, splits[i]) for i in range(100)]
    table = spark.createDataFrame(rows, "ticker string, horizon int, bar_date int, feature double, "
                                        "target double, split string")
    regressors = spark.createDataFrame([("A", i, x[i].tolist()) for i in range(100)],
                                       "ticker string, bar_date int, x array<double>")
    found = horizon_study.sequence_forecasts(table, regressors).orderBy("bar_date").toPandas()
    assert len(found) == 30
    assert np.allclose(found["y_pred"], x[70:] @ mix, atol=0.15)
