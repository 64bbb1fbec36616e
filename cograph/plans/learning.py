"""Clustering and outcome-model queries: damage features, k-means, tiers, boosted trees."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import features as X
from cograph.operators import models as M
from cograph.operators import records as R
from cograph.operators import scoring as S
from cograph.operators.activity import match_outcomes
from cograph.plans.ingest import ingest_table
from cograph.plans.records import CURRENT_MATCHES_SQL, PLAYER_RECORDS_SQL
from cograph.sources import store
from cograph.sources import tables as T
from cograph.sources import uploads as U
from cograph.session import saved, work_dir


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.player_records(T.match_players(spark, base_dir))


DAMAGE_FEATURES_SQL = f"""
SELECT row_no, account_id, coalesce(hero_damage, 0.0) AS x, coalesce(tower_damage, 0.0) AS y
FROM ({PLAYER_RECORDS_SQL}) WHERE account_id IS NOT NULL AND account_id <> 0
"""


def damage_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hero and tower damage per named player record, nulls as zero."""
    return X.damage_features(_records(spark, base_dir))


STANDARDIZED_DAMAGE_SQL = f"""
WITH f AS ({DAMAGE_FEATURES_SQL}),
m AS (SELECT avg(x) AS mx, stddev_samp(x) AS sx, avg(y) AS my, stddev_samp(y) AS sy FROM f)
SELECT row_no,
       CASE WHEN sx > 0 THEN (x - mx) / sx ELSE 0.0 END AS zx,
       CASE WHEN sy > 0 THEN (y - my) / sy ELSE 0.0 END AS zy
FROM f, m
"""


def _standardized(features: DataFrame) -> DataFrame:
    return X.standardize(features, ["x", "y"], ["zx", "zy"], keep=("row_no",))


def standardized_damage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Damage features centred and divided by their sample standard deviation."""
    return _standardized(damage_features(spark, base_dir))


def _stored_features(match_players: DataFrame) -> DataFrame:
    """Damage features written once: scaling, clustering and summary each read them again."""
    return saved(X.damage_features(R.player_records(match_players)), "damage_features")


def _clusters(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    features = _stored_features(T.match_players(spark, base_dir))
    z = _standardized(features)
    return M.kmeans_clusters(z, ["zx", "zy"], k=3, seed=42), features


def damage_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named player records in three k-means clusters of standardized damage."""
    return _clusters(spark, base_dir)[0].select("row_no", "zx", "zy", "cluster")


NEAREST_CENTROID_SQL = f"""
WITH f AS ({DAMAGE_FEATURES_SQL}),
d AS (SELECT row_no,
             (x - 5000.0) ** 2 + (y - 200.0) ** 2 AS d0,
             (x - 15000.0) ** 2 + (y - 1500.0) ** 2 AS d1,
             (x - 40000.0) ** 2 + (y - 5000.0) ** 2 AS d2 FROM f)
SELECT row_no,
       CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster,
       least(d0, d1, d2) AS dist2
FROM d
"""


def nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each named player record assigned to the nearest of three fixed damage centres."""
    return X.nearest_centre(damage_features(spark, base_dir))


def cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean damage and role name of each k-means damage cluster."""
    assigned, features = _clusters(spark, base_dir)
    return M.cluster_summary(assigned, features)


def cluster_scatter_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """2,000 clustered points chosen by hash, with raw damage, for a scatter chart."""
    assigned, features = _clusters(spark, base_dir)
    points = assigned.select("row_no", "cluster").join(features.select("row_no", "x", "y"),
                                                        "row_no")
    return M.scatter_sample(points).select("row_no", "x", "y", "cluster")


def cluster_damage(match_players: DataFrame, target: str) -> DataFrame:
    """Cluster job: write every point's cluster and the scatter sample; return the summary."""
    spark = match_players.sparkSession
    features = _stored_features(match_players)
    assigned = M.kmeans_clusters(_standardized(features), ["zx", "zy"], k=3, seed=42)
    base = target.rstrip("/")
    path = store.write_table(assigned.select("row_no", "zx", "zy", "cluster"),
                             f"{base}/clusters")
    stored = spark.read.parquet(path)
    points = stored.select("row_no", "cluster").join(features.select("row_no", "x", "y"),
                                                     "row_no")
    store.write_table(M.scatter_sample(points).select("row_no", "x", "y", "cluster"),
                      f"{base}/scatter_sample")
    return M.cluster_summary(stored, features)


def damage_clustering_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player records to three named damage clusters, chart data written alongside."""
    return cluster_damage(T.match_players(spark, base_dir), work_dir(spark, "damage_clusters"))


_PROFILES_SQL = f"""
SELECT account_id, hero_damage, tower_damage FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY row_no DESC) AS rn
  FROM ({PLAYER_RECORDS_SQL}) WHERE account_id IS NOT NULL) WHERE rn = 1
"""

DAMAGE_TIERS_SQL = f"""
SELECT account_id, hero_damage, tower_damage,
       CASE WHEN hero_damage > 20000 OR tower_damage > 3000 THEN 'high'
            WHEN hero_damage > 10000 OR tower_damage > 500 THEN 'mid' ELSE 'low' END AS tier
FROM ({_PROFILES_SQL}) WHERE hero_damage IS NOT NULL AND tower_damage IS NOT NULL
"""


def damage_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based damage tier of every account's latest profile."""
    return X.damage_tiers(R.latest_profiles(_records(spark, base_dir)))


TIER_COUNTS_SQL = f"""
SELECT t.tier, count(d.account_id) AS accounts
FROM (VALUES ('high'), ('mid'), ('low')) t(tier) LEFT JOIN ({DAMAGE_TIERS_SQL}) d USING (tier)
GROUP BY t.tier
"""


def tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts per rule-based damage tier."""
    return X.tier_counts(damage_tiers(spark, base_dir))


OUTCOME_TRAINING_TABLE_SQL = f"""
SELECT r.row_no, r.match_id,
       {", ".join(f"coalesce(CAST(r.{m} AS DOUBLE), 0.0) AS {m}" for m in R.MEASURES)},
       CASE WHEN c.radiant_win THEN 1.0 ELSE 0.0 END AS label
FROM ({PLAYER_RECORDS_SQL}) r JOIN ({CURRENT_MATCHES_SQL}) c ON c.match_id = r.match_id
WHERE c.radiant_win IS NOT NULL
"""


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.outcome_training_table(_records(spark, base_dir),
                                    R.current_matches(T.matches(spark, base_dir)))


def outcome_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled player records with six measures for outcome learning."""
    return _training(spark, base_dir)


def _model(spark: SparkSession, base_dir: str) -> M.OutcomeModel:
    return M.train_outcome_model(_training(spark, base_dir))


def outcome_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree outcome model: train and test rows and accuracies."""
    return M.model_metrics(_model(spark, base_dir))


def outcome_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each of the six measures in the outcome model."""
    return M.feature_importances(_model(spark, base_dir))


def outcome_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per held-out record: label, probability of a radiant win and prediction."""
    m = _model(spark, base_dir)
    return M.predictions(m, m.test)


def trained_weight_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of match scores weighted by the model's feature importances."""
    weights = M.importance_values(_model(spark, base_dir))
    matches = T.matches(spark, base_dir)
    averages = S.match_averages(matches, _records(spark, base_dir))
    scored = S.weighted_scores(averages, R.current_matches(matches), weights, S.DEFAULT_SIGNS,
                               S.DEFAULT_THRESHOLD)
    return S.score_accuracy(scored)


def train_from_uploads(match_good: DataFrame, player_good: DataFrame, target: str) -> DataFrame:
    """Train on uploaded files: save the model and accuracies; return the importances."""
    spark = match_good.sparkSession
    latest = U.latest_upload_per_key(match_good, ["match_id"])
    current = latest.select("match_id", "radiant_win")
    records = player_good.select("match_id", *R.MEASURES, F.struct("file_name", "line_no")
                                 .alias("k"))
    records = records.withColumn("row_no", F.xxhash64("k.file_name", "k.line_no")).drop("k")
    table = X.outcome_training_table(records, current)
    m = M.train_outcome_model(table)
    base = target.rstrip("/")
    m.model.write().overwrite().save(f"{base}/model")
    store.write_table(M.model_metrics(m), f"{base}/metrics")
    return M.feature_importances(m)


def outcome_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From uploaded match and player files to a saved outcome model and its importances."""
    matches, _ = ingest_table(spark, base_dir, "match_file_lines", U.MATCH_FORMAT, "model_matches")
    players, _ = ingest_table(spark, base_dir, "player_file_lines", U.PLAYER_FORMAT, "model_players")
    return train_from_uploads(matches, players, work_dir(spark, "outcome_model"))


def predict_uploads(model: PipelineModel, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Probability of a win of the first side for every uploaded match with players
    on both sides, beside the uploaded outcome.  The last upload of a slot counts."""
    latest = U.latest_upload_per_key(players.filter(F.col("player_slot").isNotNull()), ["match_id", "player_slot"])
    actual = U.latest_upload_per_key(matches, ["match_id"]).select("match_id", F.col("radiant_win").alias("actual"))
    scored = (model.transform(X.side_differences(latest))
              .select("match_id", "players", vector_to_array("probability")[1].alias("probability")))
    return scored.join(actual, "match_id", "left").select(
        "match_id", "players", "probability", (F.col("probability") > 0.5).alias("predicted"), "actual")


def upload_outcome_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict uploaded matches with a model of the stored ones.

    The model is saved under a fingerprint of the stored tables.  Runs over the
    same tables load it; only new data trains a new one.
    """
    def train() -> PipelineModel:
        outcomes = match_outcomes(T.matches(spark, base_dir)).filter("radiant_win is not null")
        label = F.col("radiant_win").cast("int").cast("double").alias("label")
        return M.train_match_model(X.side_differences(_records(spark, base_dir)).join(outcomes, "match_id")
                                   .select("match_id", *R.MEASURES, label))

    stamp = store.input_fingerprint(spark, [T.table_path(base_dir, t) for t in ("matches", "match_players")])
    model = M.saved_model(spark, work_dir(spark, "match_outcome_model", run=stamp), train)
    matches, _ = ingest_table(spark, base_dir, "match_file_lines", U.MATCH_FORMAT, "predicted_matches")
    players, _ = ingest_table(spark, base_dir, "player_file_lines", U.PLAYER_FORMAT, "predicted_players")
    return predict_uploads(model, players, matches)
