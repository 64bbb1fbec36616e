"""K-means, scatter sample and boosted-tree training on rows built here.

These have no SQL statement, so each is checked against a brute-force
computation on the collected rows: every point is nearest its own cluster
mean, the sample is the first rows by (hash, key), and a label that one
measure decides is learned with high hold-out accuracy.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cograph.operators import models as M
from cograph.operators.records import MEASURES


def _blobs(spark):
    """Three clouds of points plus odd rows: exact copies and a lone outlier."""
    rng = random.Random(7)
    rows = []
    key = 0
    for cx, cy in [(-5.0, -5.0), (0.0, 0.0), (6.0, 5.0)]:
        for _ in range(60):
            key += 1
            rows.append((key, cx + rng.gauss(0, 0.6), cy + rng.gauss(0, 0.6)))
    for _ in range(3):
        key += 1
        rows.append((key, 0.0, 0.0))
    key += 1
    rows.append((key, 40.0, -40.0))
    return spark.createDataFrame(rows, "row_no long, zx double, zy double")


def test_kmeans_points_are_nearest_their_own_mean(spark):
    points = _blobs(spark)
    assigned = M.kmeans_clusters(points, ["zx", "zy"], k=3, seed=42)
    rows = assigned.collect()
    assert len(rows) == points.count()
    assert sorted(r["row_no"] for r in rows) == sorted(r["row_no"] for r in points.collect())
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], []).append((r["zx"], r["zy"]))
    assert len(groups) == 3
    means = {c: (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps))
             for c, ps in groups.items()}
    for r in rows:
        own = math.dist((r["zx"], r["zy"]), means[r["cluster"]])
        best = min(math.dist((r["zx"], r["zy"]), m) for m in means.values())
        assert own <= best + 1e-9


def test_kmeans_is_reproducible(spark):
    points = _blobs(spark)
    first = {r["row_no"]: r["cluster"] for r in M.kmeans_clusters(points, ["zx", "zy"]).collect()}
    again = {r["row_no"]: r["cluster"] for r in M.kmeans_clusters(points, ["zx", "zy"]).collect()}
    assert first == again


def test_cluster_summary_sizes_and_names(spark):
    points = _blobs(spark)
    assigned = M.kmeans_clusters(points, ["zx", "zy"])
    raw = points.select("row_no", F.col("zx").alias("x"), F.col("zy").alias("y"))
    summary = M.cluster_summary(assigned, raw).collect()
    assert sum(r["size"] for r in summary) == points.count()
    by_rank = sorted(summary, key=lambda r: (r["centre_zx"] + r["centre_zy"], r["cluster"]))
    assert [r["name"] for r in by_rank] == list(M.CLUSTER_NAMES)


def test_scatter_sample_is_first_rows_by_hash_then_key(spark):
    df = spark.range(1, 501).select(F.col("id").alias("row_no"), (F.col("id") % 7).alias("v"))
    sample = [r["row_no"] for r in M.scatter_sample(df, limit=40).collect()]
    hashed = df.select("row_no", F.xxhash64("row_no").alias("h")).collect()
    expected = [r["row_no"] for r in sorted(hashed, key=lambda r: (r["h"], r["row_no"]))[:40]]
    assert sorted(sample) == sorted(expected)
    assert M.scatter_sample(df, limit=1000).count() == 500


def _labelled(spark, matches=400, per_match=5):
    """Player rows whose label is decided by kills; the other measures are noise."""
    rng = random.Random(11)
    rows = []
    row_no = 0
    for match_id in range(1, matches + 1):
        win = match_id % 2 == 0
        for _ in range(per_match):
            row_no += 1
            kills = float(rng.randint(8, 20) if win else rng.randint(0, 6))
            values = {m: float(rng.randint(0, 1000)) for m in MEASURES}
            values["kills"] = kills
            rows.append((row_no, match_id, *[values[m] for m in MEASURES], 1.0 if win else 0.0))
    cols = ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, f"row_no long, match_id long, {cols}, label double")


def test_outcome_model_holds_out_whole_matches_and_learns(spark):
    m = M.train_outcome_model(_labelled(spark))
    train_ids = {r["match_id"] for r in m.train.select("match_id").distinct().collect()}
    test_ids = {r["match_id"] for r in m.test.select("match_id").distinct().collect()}
    assert train_ids and test_ids and not (train_ids & test_ids)
    metrics = M.model_metrics(m).first()
    assert metrics["train_rows"] + metrics["test_rows"] == 2000
    assert metrics["test_accuracy"] >= 0.95
    importances = M.importance_values(m)
    assert max(importances, key=importances.get) == "kills"
    assert math.isclose(sum(importances.values()), 1.0, rel_tol=1e-9)


def test_outcome_model_needs_both_labels(spark):
    one_label = _labelled(spark, matches=20).withColumn("label", F.lit(1.0))
    with pytest.raises(ValueError):
        M.train_outcome_model(one_label)


def test_kmeans_goes_on_until_points_are_settled(spark):
    """Evenly spread points settle slowly: far more than 20 rounds after a poor start."""
    points = spark.range(40000).selectExpr("id AS row_no", "pow(id / 40000, 3) AS zx", "(id * 7919 % 40000) / 4000000 AS zy")
    rows = M.kmeans_clusters(points, ["zx", "zy"], max_iter=1).collect()
    means = {c: [sum(r[z] for r in rows if r.cluster == c) / sum(r.cluster == c for r in rows) for z in ("zx", "zy")] for c in range(3)}
    for r in rows:
        away = {c: math.dist((r.zx, r.zy), mean) for c, mean in means.items()}
        assert away[r.cluster] <= min(away.values()) * (1 + 1e-6)
