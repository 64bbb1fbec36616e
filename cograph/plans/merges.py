"""Upserts of uploaded rows into the stored match, player and profile tables.

An upload replaces the stored row of its key entirely; other stored rows
stay and new keys are added.  The merge is a left-anti join of the stored
table against the upload keys plus a union with the uploads: two shuffles on
the key, no per-key Python.  Stored tables are versioned (see
``cograph.sources.store``): a merge reads the newest version and commits the
next one, so a stopped merge leaves the table as it was, and applying the
same uploads again gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import records as R
from cograph.plans.ingest import INGEST_MATCH_FILES_SQL, INGEST_PLAYER_FILES_SQL
from cograph.plans.records import CURRENT_MATCHES_SQL, PLAYER_RECORDS_SQL
from cograph.sources import store
from cograph.sources import tables as T
from cograph.sources import uploads as U
from cograph.session import work_dir


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not updated, plus every update; ``from_upload`` marks them."""
    cols = [c for c in stored.columns if c != "from_upload"]
    flag = F.col("from_upload") if "from_upload" in stored.columns else F.lit(False)
    kept = (stored.join(updates.select(*keys).distinct(), list(keys), "left_anti")
            .select(*cols, flag.alias("from_upload")))
    new = updates.select(*cols, F.lit(True).alias("from_upload"))
    return kept.unionByName(new)


def merge_into(table_dir: str, seed: DataFrame, updates: DataFrame,
               keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``table_dir`` (seeded once from ``seed``)."""
    spark = seed.sparkSession
    if not store.versions(spark, table_dir):
        store.write_version(seed.withColumn("from_upload", F.lit(False)), table_dir)
    current = store.read_latest(spark, table_dir)
    path = store.write_version(upsert(current, updates, keys), table_dir)
    return spark.read.parquet(path)


def _table_dir(spark: SparkSession, base_dir: str, name: str, inputs: list[str]) -> str:
    stamp = store.input_fingerprint(spark, [T.table_path(base_dir, t) for t in inputs])
    return work_dir(spark, f"tables/{name}", run=stamp)


MATCH_MERGE_COLUMNS = ["match_id", "start_time", "duration", "game_mode", "radiant_win",
                       "cluster", "ingested_at"]

MERGE_MATCH_UPLOADS_SQL = f"""
WITH u AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY match_id
                                          ORDER BY file_name DESC, line_no DESC) AS rn
             FROM ({INGEST_MATCH_FILES_SQL})) WHERE rn = 1)
SELECT match_id, start_time, duration, game_mode, radiant_win, cluster, ingested_at,
       FALSE AS from_upload
FROM ({CURRENT_MATCHES_SQL}) WHERE match_id NOT IN (SELECT match_id FROM u)
UNION ALL
SELECT match_id, start_time, duration, game_mode, radiant_win, cluster,
       CAST(NULL AS TIMESTAMPTZ), TRUE FROM u
"""


def merge_match_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current match table with the good uploaded match rows upserted."""
    current = R.current_matches(T.matches(spark, base_dir)).select(*MATCH_MERGE_COLUMNS)
    good = U.parse_match_lines(T.match_file_lines(spark, base_dir))[0]
    updates = (U.latest_upload_per_key(good, ["match_id"])
               .withColumn("ingested_at", F.lit(None).cast("timestamp"))
               .select(*MATCH_MERGE_COLUMNS))
    table = _table_dir(spark, base_dir, "matches", ["matches", "match_file_lines"])
    return merge_into(table, current, updates, ["match_id"])


PLAYER_MERGE_COLUMNS = ["match_id", "player_slot", "account_id", "gold_per_min", "deaths",
                        "hero_damage", "tower_damage"]

MERGE_PLAYER_UPLOADS_SQL = f"""
WITH s AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY match_id, player_slot
                                          ORDER BY row_no DESC) AS rn
             FROM ({PLAYER_RECORDS_SQL})) WHERE rn = 1),
u AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, player_slot
                                     ORDER BY file_name DESC, line_no DESC) AS rn
        FROM ({INGEST_PLAYER_FILES_SQL})) WHERE rn = 1)
SELECT match_id, player_slot, account_id, gold_per_min, deaths, hero_damage, tower_damage,
       FALSE AS from_upload
FROM s WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.match_id = s.match_id
                                          AND u.player_slot = s.player_slot)
UNION ALL
SELECT match_id, player_slot, account_id, gold_per_min, deaths, hero_damage, tower_damage, TRUE
FROM u
"""


def latest_per_slot(records: DataFrame) -> DataFrame:
    """Per (match_id, player_slot), the record with the greatest row_no."""
    rest = [c for c in PLAYER_MERGE_COLUMNS if c not in ("match_id", "player_slot")]
    best = (records.groupBy("match_id", "player_slot")
            .agg(F.max(F.struct("row_no", *rest)).alias("r")))
    return best.select("match_id", "player_slot", *[F.col(f"r.{c}").alias(c) for c in rest])


def merge_player_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored player records by (match, slot) with the good uploaded rows upserted."""
    stored = latest_per_slot(R.player_records(T.match_players(spark, base_dir)))
    good = U.parse_player_lines(T.player_file_lines(spark, base_dir))[0]
    updates = U.latest_upload_per_key(good, ["match_id", "player_slot"]) \
        .select(*PLAYER_MERGE_COLUMNS)
    table = _table_dir(spark, base_dir, "players", ["match_players", "player_file_lines"])
    return merge_into(table, stored, updates, ["match_id", "player_slot"])


PROFILE_COLUMNS = ["account_id", *R.MEASURES]

MERGE_PROFILE_UPDATES_SQL = f"""
WITH s AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY row_no DESC) AS rn
             FROM ({PLAYER_RECORDS_SQL}) WHERE account_id IS NOT NULL) WHERE rn = 1),
u AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id
                                     ORDER BY file_name DESC, line_no DESC) AS rn
        FROM ({INGEST_PLAYER_FILES_SQL}) WHERE account_id IS NOT NULL) WHERE rn = 1)
SELECT {", ".join(PROFILE_COLUMNS)}, FALSE AS from_upload
FROM s WHERE account_id NOT IN (SELECT account_id FROM u)
UNION ALL
SELECT {", ".join(PROFILE_COLUMNS)}, TRUE FROM u
"""


def merge_profile_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account profiles refreshed from uploaded player rows (newest upload row wins)."""
    stored = R.latest_profiles(R.player_records(T.match_players(spark, base_dir))) \
        .select(*PROFILE_COLUMNS)
    good = U.parse_player_lines(T.player_file_lines(spark, base_dir))[0] \
        .filter(F.col("account_id").isNotNull())
    updates = U.latest_upload_per_key(good, ["account_id"]).select(*PROFILE_COLUMNS)
    table = _table_dir(spark, base_dir, "profiles", ["match_players", "player_file_lines"])
    return merge_into(table, stored, updates, ["account_id"])
