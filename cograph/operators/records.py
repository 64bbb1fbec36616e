"""Record-level operators: deduplication, current versions, edges, profiles.

Feeds repeat records: a player record may arrive twice with the same
``row_no`` and a match may arrive again with a later ``ingested_at``.  These
operators reduce raw feeds to one row per record or per key, always with
aggregations that combine map-side first, so a hot key (the anonymous
account, a match sent many times) never lands whole in one task before it is
reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.outcome import parse_outcome
from cograph.session import dealt

ANONYMOUS = 0

MEASURES = ["gold_per_min", "xp_per_min", "kills", "deaths", "hero_damage", "tower_damage"]

MATCH_COLUMNS = [
    "match_id", "start_time", "duration", "tower_status_radiant", "tower_status_dire",
    "barracks_status_dire", "barracks_status_radiant", "first_blood_time", "game_mode",
    "radiant_win", "negative_votes", "positive_votes", "cluster", "ingested_at",
]


def player_records(match_players: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``row_no``: exact copies of a record collapse."""
    return dealt(match_players, tasks, "row_no").dropDuplicates(["row_no"])


def current_matches(matches: DataFrame) -> DataFrame:
    """Latest received version of each match, outcome text read as boolean.

    The version with the greatest ``ingested_at`` wins.  Versions tied on it
    should be exact copies; when a feed breaks that, the largest whole row
    (columns compared in order, a null below any value) wins, so the result
    never depends on row order.
    """
    rest = [c for c in MATCH_COLUMNS if c not in ("match_id", "ingested_at")]
    latest = (matches
              .groupBy("match_id")
              .agg(F.max(F.struct("ingested_at", *rest)).alias("v")))
    return latest.select(
        "match_id",
        *[parse_outcome(F.col("v.radiant_win")).alias(c) if c == "radiant_win"
          else F.col(f"v.{c}").alias(c) for c in rest],
        F.col("v.ingested_at").alias("ingested_at"),
    )


def participation_edges(records: DataFrame) -> DataFrame:
    """Account-to-match edges: one per record with a known account."""
    return (records.filter(F.col("account_id").isNotNull())
            .select("match_id", "account_id", "row_no"))


def named_edges(match_players: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct (match, account) edges of named accounts (not null, not 0)."""
    named = (match_players
             .filter(F.col("account_id").isNotNull() & (F.col("account_id") != ANONYMOUS))
             .select("match_id", "account_id"))
    return dealt(named, tasks, "match_id").distinct()


def known_account_edges(match_players: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct (match, account) edges of all non-null accounts, anonymous kept."""
    known = match_players.filter(F.col("account_id").isNotNull()).select("match_id", "account_id")
    return dealt(known, tasks, "match_id").distinct()


def drop_orphans(match_players: DataFrame, matches: DataFrame) -> DataFrame:
    """Player rows whose match is known; a repeated match does not multiply rows."""
    return match_players.join(matches.select("match_id"), "match_id", "left_semi")


def match_key_violations(matches: DataFrame) -> DataFrame:
    """Match ids stored more than once: row count and number of distinct versions."""
    versions = matches.groupBy(*MATCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("match_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1)
            .select("match_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint")))


def player_slot_violations(records: DataFrame) -> DataFrame:
    """Places held by several records and named accounts listed twice in a match."""
    slots = (records.groupBy("match_id", "player_slot").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > 1)
             .select(F.lit("slot").alias("kind"), "match_id", "player_slot",
                     F.lit(None).cast("bigint").alias("account_id"), "n"))
    accounts = (records
                .filter(F.col("account_id").isNotNull() & (F.col("account_id") != ANONYMOUS))
                .groupBy("match_id", "account_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .select(F.lit("account").alias("kind"), "match_id",
                        F.lit(None).cast("int").alias("player_slot"), "account_id", "n"))
    return slots.unionByName(accounts)


def latest_profiles(records: DataFrame) -> DataFrame:
    """Last record of each account wins whole (nulls kept); ``rows`` counts its records."""
    agg = (records.filter(F.col("account_id").isNotNull())
           .groupBy("account_id")
           .agg(F.max(F.struct("row_no", *MEASURES)).alias("last"),
                F.count(F.lit(1)).alias("rows")))
    return agg.select("account_id", *[F.col(f"last.{m}").alias(m) for m in MEASURES],
                      F.col("last.row_no").alias("last_row_no"), "rows")


def outcome_text_audit(matches: DataFrame) -> DataFrame:
    """Each distinct raw outcome text (null too), its row count and its reading."""
    return (matches.groupBy("radiant_win").agg(F.count(F.lit(1)).alias("rows"))
            .select("radiant_win", parse_outcome("radiant_win").alias("parsed"), "rows"))


def long_radiant_wins(current: DataFrame, min_duration: int = 2000) -> DataFrame:
    """One-row count of matches longer than ``min_duration`` won by radiant."""
    return (current.filter((F.col("duration") > min_duration) & F.col("radiant_win"))
            .agg(F.count(F.lit(1)).alias("n")))
