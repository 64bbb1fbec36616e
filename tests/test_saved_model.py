"""The outcome model of whole matches: trained once, saved, and used for uploads."""

from __future__ import annotations

import pytest

from cograph.operators import features, models
from cograph.plans import learning


def test_a_second_run_trains_nothing(spark, mid_dir, monkeypatch):
    found = learning.upload_outcome_prediction_job(spark, mid_dir).toPandas()
    assert found["match_id"].is_unique and found["probability"].between(0, 1).all() and (found["players"] >= 2).all()
    known = found.dropna(subset=["actual"])
    right = (known["predicted"] == known["actual"].astype(bool)).mean()
    share = known["actual"].astype(bool).mean()
    assert len(known) > 50 and right >= max(share, 1 - share)

    def fail(*_):
        raise AssertionError("a saved model must not be trained again")

    monkeypatch.setattr(models, "train_match_model", fail)
    again = learning.upload_outcome_prediction_job(spark, mid_dir).toPandas()
    assert again.sort_values("match_id").reset_index(drop=True).equals(found.sort_values("match_id").reset_index(drop=True))


def test_a_stopped_training_leaves_no_model(spark, tmp_path):
    def stopped():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        models.saved_model(spark, f"{tmp_path}/model", stopped)
    assert not (tmp_path / "model").exists()


def test_one_outcome_is_not_enough(spark):
    rows = spark.createDataFrame([(i, *[1.0] * 6, 1.0) for i in range(5)], "match_id long, " + ", ".join(f"{m} double" for m in features.MEASURES) + ", label double")
    with pytest.raises(ValueError, match="both classes"):
        models.train_match_model(rows)


def test_side_differences(spark):
    rows = [(1, 0, 10.0), (1, 1, None), (1, 130, 1.0), (2, 0, 5.0), (3, 0, 2.0), (3, 128, 1.0), (3, None, 99.0)]
    records = spark.createDataFrame(rows, "match_id long, player_slot int, kills double")
    assert sorted(map(tuple, features.side_differences(records, ["kills"]).collect())) == [(1, 3, 4.0), (3, 2, 1.0)]
