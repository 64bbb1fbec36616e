"""Queries over stored match and player records: current versions, checks, edges.

Each query function takes a session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables (as views of the same names); tests compare the
Spark result with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import records as R
from cograph.sources import store
from cograph.sources import tables as T
from cograph.session import work_dir

# Outcome text read as boolean, shared by the SQL statements below.
OUTCOME_SQL = ("CASE WHEN lower(trim(radiant_win)) = 'true' THEN TRUE "
               "WHEN lower(trim(radiant_win)) = 'false' THEN FALSE END")

CURRENT_MATCHES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingested_at DESC, start_time DESC NULLS LAST, duration DESC NULLS LAST,
             tower_status_radiant DESC NULLS LAST, tower_status_dire DESC NULLS LAST,
             barracks_status_dire DESC NULLS LAST, barracks_status_radiant DESC NULLS LAST,
             first_blood_time DESC NULLS LAST, game_mode DESC NULLS LAST,
             radiant_win DESC NULLS LAST, negative_votes DESC NULLS LAST,
             positive_votes DESC NULLS LAST, cluster DESC NULLS LAST) AS rn
  FROM matches)
SELECT match_id, start_time, duration, tower_status_radiant, tower_status_dire,
       barracks_status_dire, barracks_status_radiant, first_blood_time, game_mode,
       {OUTCOME_SQL} AS radiant_win, negative_votes, positive_votes, cluster, ingested_at
FROM ranked WHERE rn = 1
"""

PLAYER_RECORDS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY row_no) AS rn_
               FROM match_players) WHERE rn_ = 1
"""


def current_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per match: latest version, outcome as boolean."""
    return R.current_matches(T.matches(spark, base_dir))


MATCH_KEY_VIOLATIONS_SQL = """
SELECT match_id, sum(c) AS rows, count(*) AS versions
FROM (SELECT match_id, start_time, duration, tower_status_radiant, tower_status_dire,
             barracks_status_dire, barracks_status_radiant, first_blood_time, game_mode,
             radiant_win, negative_votes, positive_votes, cluster, ingested_at, count(*) AS c
      FROM matches
      GROUP BY ALL)
GROUP BY match_id HAVING sum(c) > 1
"""


def match_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match ids stored more than once, copies told from conflicting versions."""
    return R.match_key_violations(T.matches(spark, base_dir))


PLAYER_SLOT_VIOLATIONS_SQL = f"""
WITH rec AS ({PLAYER_RECORDS_SQL})
SELECT 'slot' AS kind, match_id, player_slot, CAST(NULL AS BIGINT) AS account_id, count(*) AS n
FROM rec GROUP BY match_id, player_slot HAVING count(*) > 1
UNION ALL
SELECT 'account', match_id, CAST(NULL AS INTEGER), account_id, count(*)
FROM rec WHERE account_id IS NOT NULL AND account_id <> 0
GROUP BY match_id, account_id HAVING count(*) > 1
"""


def player_slot_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots held by several records and accounts listed twice in a match."""
    return R.player_slot_violations(R.player_records(T.match_players(spark, base_dir)))


DROP_ORPHAN_PARTICIPATIONS_SQL = """
SELECT match_id, account_id, player_slot, gold_per_min, deaths, hero_damage, tower_damage, row_no
FROM match_players p WHERE EXISTS (SELECT 1 FROM matches m WHERE m.match_id = p.match_id)
"""


def drop_orphan_participations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player rows whose match is known, copies kept."""
    kept = R.drop_orphans(T.match_players(spark, base_dir), T.matches(spark, base_dir))
    return kept.select("match_id", "account_id", "player_slot", "gold_per_min", "deaths",
                       "hero_damage", "tower_damage", "row_no")


LATEST_PROFILES_SQL = f"""
WITH rec AS ({PLAYER_RECORDS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY row_no DESC) AS rn,
                  count(*) OVER (PARTITION BY account_id) AS rows
           FROM rec WHERE account_id IS NOT NULL)
SELECT account_id, gold_per_min, xp_per_min, kills, deaths, hero_damage, tower_damage,
       row_no AS last_row_no, rows
FROM ranked WHERE rn = 1
"""


def latest_profiles(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write one profile per account, from its last record as a whole, and return them.

    The profile table at ``target`` (by default in the shared folder) gets a new
    version in place of the older ones; ``store.read_latest`` finds it.
    """
    profiles = R.latest_profiles(R.player_records(T.match_players(spark, base_dir)))
    return spark.read.parquet(store.write_version(profiles, target or work_dir(spark, "profiles", run="current")))


PARTICIPATION_EDGES_SQL = f"""
SELECT match_id, account_id, row_no FROM ({PLAYER_RECORDS_SQL}) WHERE account_id IS NOT NULL
"""


def participation_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-to-match edges, one per record with a known account."""
    return R.participation_edges(R.player_records(T.match_players(spark, base_dir)))


DISTINCT_NAMED_EDGES_SQL = """
SELECT DISTINCT match_id, account_id FROM match_players
WHERE account_id IS NOT NULL AND account_id <> 0
"""


def distinct_named_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (match, account) edges without the anonymous account."""
    return R.named_edges(T.match_players(spark, base_dir))


FILTERED_MATCH_COUNT_SQL = f"""
SELECT count(*) AS n FROM ({CURRENT_MATCHES_SQL}) WHERE duration > 2000 AND radiant_win
"""


def filtered_match_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of long matches won by the radiant side, over current versions."""
    return R.long_radiant_wins(R.current_matches(T.matches(spark, base_dir)))


OUTCOME_TEXT_AUDIT_SQL = f"""
SELECT radiant_win, {OUTCOME_SQL} AS parsed, count(*) AS rows FROM matches GROUP BY radiant_win
"""


def outcome_text_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each raw outcome text and how it reads."""
    return R.outcome_text_audit(T.matches(spark, base_dir))


LOAD_GRAPH_TABLES_SQL = f"""
SELECT match_id, account_id, row_no FROM ({PLAYER_RECORDS_SQL}) p
WHERE account_id IS NOT NULL AND EXISTS (SELECT 1 FROM matches m WHERE m.match_id = p.match_id)
"""


def build_graph_tables(matches: DataFrame, match_players: DataFrame, target: str) -> DataFrame:
    """Write the match, edge and profile tables under ``target`` once; return the edges.

    Each table is committed atomically; when all three exist nothing is
    rewritten and the stored edges are returned, so a rerun after a stop
    finishes only the missing tables.
    """
    spark = matches.sparkSession
    base = target.rstrip("/")
    current = R.current_matches(matches)
    records = R.player_records(match_players)
    edges = R.participation_edges(R.drop_orphans(records, matches))
    store.write_table(current, f"{base}/matches")
    store.write_table(edges, f"{base}/edges")
    stored_edges = spark.read.parquet(f"{base}/edges")
    profiles = R.latest_profiles(records).join(
        stored_edges.select("account_id").distinct(), "account_id", "left_semi")
    store.write_table(profiles, f"{base}/profiles")
    return stored_edges.select("match_id", "account_id", "row_no")


def load_graph_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the graph tables once per input under the shared folder; return the edges."""
    inputs = [T.table_path(base_dir, "matches"), T.table_path(base_dir, "match_players")]
    stamp = store.input_fingerprint(spark, inputs)
    target = work_dir(spark, "graph_tables", run=stamp)
    return build_graph_tables(T.matches(spark, base_dir), T.match_players(spark, base_dir),
                              target)
