"""Model windows, the moving-average search and shifted predictions against plain pandas."""

import numpy as np
import pytest

from tidemark.functions.columns import REGIME_CLASSES
from tidemark.operators import align
from tidemark.plans import detectors
from tidemark.plans import forecasting as fc


@pytest.fixture(scope="module")
def table(spark, odd):
    rows = fc.forecast_table_with_split(spark, odd).toPandas()
    return dict(list(rows.sort_values("bar_date").groupby("universe_id")))


def test_sequence_windows_end_at_their_row(spark, odd, table):
    found = fc.sequence_windows(spark, odd, 5).toPandas()
    expected = 0
    for universe, rows in table.items():
        values = rows[align.FORECAST_FEATURE_COLUMNS].to_numpy(np.float32)
        ends = [i for i in range(4, len(rows)) if not np.isnan(rows["target"].iloc[i])]
        mine = found[found["universe_id"] == universe].sort_values("bar_date")
        assert mine["bar_date"].tolist() == rows["bar_date"].iloc[ends].tolist()
        for i, window in zip(ends, mine["window"]):
            assert np.array_equal(np.stack([np.array(x, np.float32) for x in window]), values[i - 4:i + 1])
        train = mine[mine["split"] == "train"]
        held = max(1, int(0.15 * len(train))) if len(train) else 0
        assert train["holdout"].tolist() == [False] * (len(train) - held) + [True] * held
        assert not mine[mine["split"] != "train"]["holdout"].any()
        expected += len(ends)
    assert len(found) == expected > 0


def test_context_windows_hold_past_returns_only(spark, odd, table):
    found = fc.context_windows(spark, odd, 7).toPandas()
    for universe, rows in table.items():
        mine = found[found["universe_id"] == universe].sort_values("bar_date")
        assert mine["bar_date"].tolist() == rows["bar_date"].iloc[:-1].tolist()
        for i, (context, after) in enumerate(zip(mine["context"], mine["next_cov"])):
            assert list(context) == rows["t_ret"].iloc[max(0, i - 6):i + 1].tolist()
            assert list(after) == rows[["b_ret", "y_chg"]].iloc[i].tolist()


def test_moving_average_search_picks_the_smallest_error(spark, odd, table):
    found = fc.moving_average_window_search(spark, odd, (5, 20)).toPandas()
    for universe, rows in table.items():
        mine = found[found["universe_id"] == universe].set_index("k")
        for k in mine.index:
            error = (rows["t_ret"].rolling(k).mean() - rows["target"])[rows["split"] == "val"].dropna()
            if len(error):
                assert mine.loc[k, "val_rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
        if len(mine):
            assert mine["chosen"].sum() == 1
            assert mine["val_rmse"].isna().all() or mine[mine["chosen"]]["val_rmse"].iloc[0] == mine["val_rmse"].min()


def test_shifted_predictions_add_the_tuned_shifts(spark, odd):
    shifts = detectors.tune_class_shifts(spark, odd).toPandas().set_index(["detector", "ticker"])
    rows = detectors.label_detector_scores(spark, odd).toPandas().drop_duplicates("score_id")
    rows = rows[rows["class_probs"].notna()].set_index("score_id")
    found = detectors.shifted_class_predictions(spark, odd).toPandas().set_index("score_id")["predicted"]
    assert set(found.index) == set(rows.index)
    for score_id, row in rows.iterrows():
        p = np.array(row["class_probs"], dtype=float)
        if (row["detector"], row["ticker"]) in shifts.index:
            chosen = shifts.loc[(row["detector"], row["ticker"])]
            p[:2] += [chosen["shift_crash"], chosen["shift_correction"]]
        assert found[score_id] == REGIME_CLASSES[int(np.argmax(p))]
