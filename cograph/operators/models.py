"""MLlib models: k-means damage clusters and the boosted-tree outcome model.

Only models, centres (k rows) and importances (one value per feature) ever
reach the driver; points stay in DataFrames.  Training input is hashed into
a fixed number of partitions and sorted by key first, so a rerun on the same
data sees the same partitions and gives the same model.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.operators.records import MEASURES
from cograph.session import saved
from cograph.sources import store

# Bar-chart labels of the six outcome features.
FEATURE_LABELS = {"gold_per_min": "GPM", "xp_per_min": "XPM", "kills": "KILLS",
                  "deaths": "DEATHS", "hero_damage": "H DMG", "tower_damage": "T DMG"}

# Cluster names by rank of the summed standardized centre, smallest first.
CLUSTER_NAMES = ("Support", "Average", "Carry")

SETTLED = 1e-7


def _stable(df: DataFrame, key: str) -> DataFrame:
    """Rows in an order that a rerun repeats, in as many partitions as the session shuffles into."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def _nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]):
    """Column: index of the nearest centre (squared Euclidean), ties to smaller index."""
    dists = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)),
                 F.lit(0.0)) for centre in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    out = None
    for i, d in enumerate(dists):
        out = F.when(d == best, F.lit(i)) if out is None else out.when(d == best, F.lit(i))
    return out


def _nearest_id(cols: Sequence[str], centres: dict[int, Sequence[float]]):
    """Column: the cluster whose centre is nearest."""
    return F.element_at(F.array(*[F.lit(i) for i in centres]), _nearest(cols, list(centres.values())) + 1)


def _settled(centres: dict[int, Sequence[float]], means: dict[int, Sequence[float]]) -> bool:
    """True if no centre moves by more than ``SETTLED`` of the least gap between two.

    A point on a border is at least half a gap away from both centres, so another
    centre is nearer by at most about four times that share.
    """
    gap = min((math.dist(a, b) for a, b in combinations(means.values(), 2)), default=math.inf)
    return centres.keys() == means.keys() and all(math.dist(centres[i], means[i]) <= SETTLED * gap for i in means)


def kmeans_clusters(points: DataFrame, cols: Sequence[str], k: int = 3, seed: int = 42,
                    max_iter: int = 20, tol: float = 1e-4, key: str = "row_no") -> DataFrame:
    """(key, *cols, cluster): MLlib k-means, then Lloyd rounds until stable.

    MLlib stops within ``tol``; the rounds here move every centre to the mean of its
    points until no point changes clusters, however many rounds that takes, so each
    point ends nearest its own cluster's mean.  Among very many points some always
    lie on a border: there, centres that move less than ``SETTLED`` are stable too.
    """
    data = _stable(points.select(key, *cols), key)
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol,
                   featuresCol="features", predictionCol="cluster").fit(assembled)
    data = saved(data, "cluster_points")
    centres = {i: tuple(map(float, c)) for i, c in enumerate(model.clusterCenters())}
    before = None
    while True:
        # One pass gives both the means of the current clusters and how many
        # points the last move of the centres changed: k rows reach the driver.
        cluster = _nearest_id(cols, centres)
        moved = F.lit(1) if before is None else (cluster != _nearest_id(cols, before)).cast("int")
        rows = (data.select(*cols, cluster.alias("cluster"), moved.alias("moved")).groupBy("cluster")
                .agg(*[F.avg(c).alias(c) for c in cols], F.sum("moved").alias("moved")).collect())
        means = {r["cluster"]: tuple(r[c] for c in cols) for r in sorted(rows, key=lambda r: r["cluster"])}
        if sum(r["moved"] for r in rows) == 0 or _settled(centres, means):
            return data.select(key, *cols, cluster.alias("cluster"))
        before, centres = centres, means


def cluster_summary(assigned: DataFrame, raw: DataFrame, key: str = "row_no",
                    z: Sequence[str] = ("zx", "zy"), xy: Sequence[str] = ("x", "y"),
                    names: Sequence[str] = CLUSTER_NAMES) -> DataFrame:
    """Per cluster: size, mean raw x/y, mean standardized centre and role name."""
    joined = assigned.select(key, "cluster", *z).join(raw.select(key, *xy), key)
    summary = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(xy[0]).alias("mean_x"), F.avg(xy[1]).alias("mean_y"),
        F.avg(z[0]).alias("centre_zx"), F.avg(z[1]).alias("centre_zy"))
    # k rows only: ranking them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("centre_zx") + F.col("centre_zy"),
                                              "cluster")) - 1
    name = F.element_at(F.array(*[F.lit(n) for n in names]), rank.cast("int") + 1)
    return summary.select(F.col("cluster").cast("int"), name.alias("name"),
                          F.col("size").cast("bigint"), "mean_x", "mean_y",
                          "centre_zx", "centre_zy")


def scatter_sample(df: DataFrame, key: str = "row_no", limit: int = 2000) -> DataFrame:
    """``limit`` points chosen by hash of the key: reproducible, unbiased by id range."""
    return df.orderBy(F.xxhash64(key), key).limit(limit)


def in_test_split(match_id: str = "match_id", percent: int = 20):
    """Column: true for the ~``percent``% of matches held out, by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(match_id)), F.lit(100)) < percent


@dataclass
class OutcomeModel:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    features: list[str]


def _boosted_trees(features: Sequence[str], max_iter: int = 10, max_depth: int = 5,
                   max_bins: int = 32, step: float = 0.1, seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                      maxDepth=max_depth, maxBins=max_bins, stepSize=step, seed=seed,
                      lossType="logistic"),
    ])


def train_outcome_model(table: DataFrame, features: Sequence[str] = MEASURES,
                        max_iter: int = 10, max_depth: int = 5, max_bins: int = 32,
                        step: float = 0.1, seed: int = 42,
                        test_percent: int = 20) -> OutcomeModel:
    """Gradient-boosted trees on a match-level split; both labels must be in training.

    The table is stored, since the label check, the training and every later use of
    ``train`` and ``test`` read it again.
    """
    data = saved(table.withColumn("is_test", in_test_split("match_id", test_percent)), "outcome_training")
    train = data.filter(~F.col("is_test")).drop("is_test")
    test = data.filter(F.col("is_test")).drop("is_test")
    labels = [r[0] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        raise ValueError(f"training data holds labels {labels}; both classes are needed")
    model = _boosted_trees(features, max_iter, max_depth, max_bins, step, seed).fit(_stable(train, "row_no"))
    return OutcomeModel(model=model, train=train, test=test, features=list(features))


def _gbt(m: OutcomeModel) -> GBTClassificationModel:
    return m.model.stages[-1]


def predictions(m: OutcomeModel, df: DataFrame) -> DataFrame:
    """(row_no, match_id, label, probability of 1, prediction)."""
    out = m.model.transform(df)
    return out.select("row_no", "match_id", "label",
                      vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").cast("double").alias("prediction"))


def model_metrics(m: OutcomeModel) -> DataFrame:
    """One row: train_rows, test_rows, train_accuracy, test_accuracy."""
    both = (predictions(m, m.train).withColumn("is_test", F.lit(False))
            .unionByName(predictions(m, m.test).withColumn("is_test", F.lit(True))))
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return both.agg(
        F.count(F.when(~F.col("is_test"), F.lit(1))).cast("bigint").alias("train_rows"),
        F.count(F.when(F.col("is_test"), F.lit(1))).cast("bigint").alias("test_rows"),
        F.avg(F.when(~F.col("is_test"), hit)).alias("train_accuracy"),
        F.avg(F.when(F.col("is_test"), hit)).alias("test_accuracy"))


def importance_values(m: OutcomeModel) -> dict[str, float]:
    """Feature importances of the trained trees (sum to 1), by feature name."""
    values = _gbt(m).featureImportances.toArray().tolist()
    return dict(zip(m.features, values))


def feature_importances(m: OutcomeModel, labels: dict[str, str] = FEATURE_LABELS) -> DataFrame:
    """(feature, label, importance, rank): rank 1 largest, ties by feature name."""
    values = importance_values(m)
    spark = m.train.sparkSession
    rows = [(f, labels.get(f, f.upper()), float(values[f])) for f in m.features]
    df = spark.createDataFrame(rows, "feature string, label string, importance double")
    # One row per feature: ranking them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature"))
    return df.select("feature", "label", "importance", rank.cast("int").alias("rank"))


def train_match_model(table: DataFrame, features: Sequence[str] = MEASURES) -> PipelineModel:
    """Boosted trees over one labelled row per match; both labels must occur."""
    train = _stable(table, "match_id")
    labels = [r[0] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        raise ValueError(f"training data holds labels {labels}; both classes are needed")
    return _boosted_trees(features).fit(train)


def saved_model(spark: SparkSession, path: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved at ``path``.  Only if there is none, ``train`` makes it.

    It is moved into place when it is complete, so a stopped run leaves no half
    a model, and what is returned is always read from the saved files.
    """
    if not store.exists(spark, f"{path}/metadata"):
        staging = f"{path}.staging-{uuid.uuid4().hex}"
        train().save(staging)
        store.move_into_place(spark, staging, path)
    return PipelineModel.load(path)
