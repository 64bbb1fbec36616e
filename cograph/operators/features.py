"""Feature tables for clustering and learning, and the damage tier rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.operators.activity import SIDE_FROM_SLOT
from cograph.operators.records import ANONYMOUS, MEASURES

# Fixed damage centres (hero damage, tower damage) for rule-based assignment.
DAMAGE_CENTRES = ((5000.0, 200.0), (15000.0, 1500.0), (40000.0, 5000.0))

# Damage tiers: 'high' above 20000 hero or 3000 tower damage, else 'mid'
# above 10000 or 500, else 'low'; comparisons strict.
HIGH_TIER = (20000.0, 3000.0)
MID_TIER = (10000.0, 500.0)
TIERS = ("high", "mid", "low")


def damage_features(records: DataFrame) -> DataFrame:
    """(row_no, account_id, x, y): hero and tower damage of named records, null as 0."""
    return (records
            .filter(F.col("account_id").isNotNull() & (F.col("account_id") != ANONYMOUS))
            .select("row_no", "account_id",
                    F.coalesce(F.col("hero_damage"), F.lit(0.0)).alias("x"),
                    F.coalesce(F.col("tower_damage"), F.lit(0.0)).alias("y")))


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each column (one small global aggregate)."""
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"),
                                              F.stddev_samp(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], out: Sequence[str],
                keep: Sequence[str] = ("row_no",)) -> DataFrame:
    """(v - mean) / sample std per column; a constant column (or one row) gives 0."""
    moments = column_moments(df, cols)
    exprs = []
    for c, o in zip(cols, out):
        mean, sd = moments[c]
        if mean is None or sd is None or sd == 0 or sd != sd:
            exprs.append(F.lit(0.0).alias(o))
        else:
            exprs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(o))
    return df.select(*keep, *exprs)


def nearest_centre(df: DataFrame, x: str = "x", y: str = "y",
                   centres: Sequence[tuple[float, float]] = DAMAGE_CENTRES) -> DataFrame:
    """(row_no, cluster, dist2): nearest fixed centre by squared distance, ties to smaller."""
    dists = [((F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2)
             for cx, cy in centres]
    best = F.least(*dists)
    cluster = None
    for i, d in enumerate(dists):
        cluster = F.when(d == best, F.lit(i)) if cluster is None else cluster.when(d == best, F.lit(i))
    return df.select("row_no", cluster.alias("cluster"), best.alias("dist2"))


def tier_rule(x: str = "hero_damage", y: str = "tower_damage",
              high: tuple[float, float] = HIGH_TIER,
              mid: tuple[float, float] = MID_TIER) -> Column:
    """Tier column: 'high' / 'mid' / 'low' by strict thresholds on two measures."""
    return (F.when((F.col(x) > high[0]) | (F.col(y) > high[1]), F.lit("high"))
            .when((F.col(x) > mid[0]) | (F.col(y) > mid[1]), F.lit("mid"))
            .otherwise(F.lit("low")))


def damage_tiers(profiles: DataFrame) -> DataFrame:
    """Tier of each profile with both damages known."""
    kept = profiles.filter(F.col("hero_damage").isNotNull() & F.col("tower_damage").isNotNull())
    return kept.select("account_id", "hero_damage", "tower_damage",
                       tier_rule().alias("tier"))


def tier_counts(tiers: DataFrame, names: Sequence[str] = TIERS) -> DataFrame:
    """Accounts per tier, every tier listed (0 when empty)."""
    names = tiers.sparkSession.createDataFrame([(t,) for t in names], "tier string")
    counts = tiers.groupBy("tier").agg(F.count(F.lit(1)).alias("accounts"))
    return names.join(counts, "tier", "left").select(
        "tier", F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"))


def outcome_training_table(records: DataFrame, current: DataFrame) -> DataFrame:
    """Labelled records: six measures as double (null as 0), label 1.0/0.0 from the outcome.

    Records of unknown matches and of matches with an unreadable outcome drop;
    the label is never filled.
    """
    joined = records.join(current.select("match_id", "radiant_win"), "match_id")
    return (joined.filter(F.col("radiant_win").isNotNull())
            .select("row_no", "match_id",
                    *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES],
                    F.when(F.col("radiant_win"), 1.0).otherwise(0.0).alias("label")))


def side_differences(records: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(match_id, players, *measures) of every match with players on both sides.

    A measure is its mean over the first side's records minus that over the
    second's, nulls as 0.  ``records`` holds each player record once; those
    without a slot are on no side.
    """
    first = F.col("player_slot") < SIDE_FROM_SLOT
    value = {m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in measures}
    return (records.filter(F.col("player_slot").isNotNull()).groupBy("match_id")
            .agg(F.count_if(first).alias("on_first"), F.count_if(~first).alias("on_second"),
                 *[(F.avg(F.when(first, v)) - F.avg(F.when(~first, v))).alias(m) for m, v in value.items()])
            .filter("on_first > 0 and on_second > 0")
            .select("match_id", (F.col("on_first") + F.col("on_second")).alias("players"), *measures))
