"""Per-match averages of player measures and weighted outcome scores.

A match is scored by a signed weighted sum of its players' average measures
and predicted a radiant win when the score is above a threshold.  Averages
are one grouped aggregation with map-side partial sums; scores are column
arithmetic; accuracy is one global aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.outcome import win_loss
from cograph.operators.records import ANONYMOUS, MEASURES
from cograph.session import dealt

AVG_COLUMNS = [f"avg_{m}" for m in MEASURES]

# Weights used when no trained weights are given: 0.1 for five measures,
# 0.5 for tower damage; deaths count against the radiant side.
DEFAULT_WEIGHTS = {"gold_per_min": 0.1, "xp_per_min": 0.1, "kills": 0.1, "deaths": 0.1,
                   "hero_damage": 0.1, "tower_damage": 0.5}
DEFAULT_SIGNS = {"deaths": -1}
DEFAULT_THRESHOLD = 2000.0

# The single-match report's simple score: gold per minute, tower damage and
# deaths (negative), threshold 250.
REPORT_WEIGHTS = {"gold_per_min": 0.2, "tower_damage": 0.3, "deaths": 0.1}
REPORT_SIGNS = {"deaths": -1}
REPORT_THRESHOLD = 250.0


def _averages(match_ids: DataFrame, rows: DataFrame) -> DataFrame:
    per_match = rows.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in MEASURES])
    return (match_ids.join(per_match, "match_id", "left")
            .select("match_id",
                    F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"),
                    *AVG_COLUMNS))


def match_averages(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Per distinct match of ``matches``: record count and mean of six measures.

    Records with a null account are left out; a double-listed account counts
    twice; matches without records have 0 players and null averages.
    """
    ids = matches.select("match_id").distinct()
    rows = records.filter(F.col("account_id").isNotNull()).select("match_id", *MEASURES)
    return _averages(ids, rows)


def match_averages_from_profiles(matches: DataFrame, records: DataFrame, profiles: DataFrame,
                                 tasks: int | None = None) -> DataFrame:
    """As ``match_averages`` but every record contributes its account's latest profile.

    For large tables, ``tasks`` is the number of tasks to join and average in.  The
    anonymous account has a large share of all records, so its profile is copied to each.
    """
    ids = matches.select("match_id").distinct()
    rows = records.filter(F.col("account_id").isNotNull()).select("match_id", "account_id")
    profiles = profiles.select("account_id", *MEASURES)
    key = ["account_id"]
    if tasks is not None:
        anonymous = F.col("account_id") == ANONYMOUS
        rows = rows.withColumn("copy", F.when(anonymous, F.pmod(F.xxhash64("match_id"), F.lit(tasks))).otherwise(0))
        profiles = profiles.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.when(anonymous, F.lit(tasks - 1)).otherwise(0).cast("bigint"))))
        key.append("copy")
    met = dealt(rows, tasks, *key).join(dealt(profiles, tasks, *key), key)
    return _averages(ids, dealt(met.select("match_id", *MEASURES), tasks, "match_id"))


def weighted_sum(weights: Mapping[str, float], signs: Mapping[str, int] | None = None,
                 null_as_zero: bool = False):
    """Column: sum of weight * sign * avg_<measure>, added in the order of ``weights``."""
    signs = signs or {}
    total = None
    for m in weights:
        avg = F.col(f"avg_{m}")
        if null_as_zero:
            avg = F.coalesce(avg, F.lit(0.0))
        term = F.lit(float(weights[m]) * signs.get(m, 1)) * avg
        total = term if total is None else total + term
    return total


def weighted_scores(averages: DataFrame, current: DataFrame,
                    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
                    signs: Mapping[str, int] = DEFAULT_SIGNS,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(match_id, score, predicted, actual); a null average gives a null score."""
    score = weighted_sum(weights, signs)
    return (averages.join(current.select("match_id", F.col("radiant_win").alias("actual")),
                          "match_id", "left")
            .select("match_id", score.alias("score"),
                    (score > F.lit(float(threshold))).alias("predicted"), "actual"))


def score_accuracy(scored: DataFrame) -> DataFrame:
    """processed (score and truth known), correct, accuracy (null if none processed)."""
    usable = F.col("score").isNotNull() & F.col("actual").isNotNull()
    agg = scored.agg(
        F.count(F.when(usable, F.lit(1))).alias("processed"),
        F.count(F.when(usable & (F.col("predicted") == F.col("actual")), F.lit(1)))
        .alias("correct"))
    return agg.select(
        "processed", "correct",
        F.when(F.col("processed") > 0,
               F.col("correct").cast("double") / F.col("processed")).alias("accuracy"))


def decision_report(lookups: DataFrame, averages: DataFrame, current: DataFrame,
                    weights: Mapping[str, float] | None = REPORT_WEIGHTS,
                    signs: Mapping[str, int] = REPORT_SIGNS,
                    threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """Per lookup request: the match's averages, score, prediction, truth and verdict.

    Nulls count as 0 in the score.  An unknown or null match id gives
    ``found = false`` and nulls, never another match.  Raises without weights.
    """
    if not weights:
        raise ValueError("decision report needs weights; none were given")
    known = (averages.join(current.select("match_id", "radiant_win"), "match_id", "left")
             .withColumn("found", F.lit(True)))
    joined = lookups.select("request_id", "match_id").join(known, "match_id", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    score = weighted_sum(weights, signs, null_as_zero=True)
    prediction = F.when(found, F.when(score > F.lit(float(threshold)), "WIN").otherwise("LOSS"))
    truth = F.when(found, win_loss("radiant_win"))
    return joined.select(
        "request_id", "match_id", found.alias("found"),
        "avg_gold_per_min", "avg_deaths", "avg_tower_damage",
        F.when(found, score).alias("score"),
        prediction.alias("prediction"), truth.alias("truth"),
        F.when(truth.isNotNull(), F.when(prediction == truth, "RIGHT").otherwise("WRONG"))
        .alias("verdict"))
