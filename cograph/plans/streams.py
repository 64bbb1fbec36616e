"""Streaming queries: each runs its stream over the table files of a folder, then reads the result.

The folder stands for a landing area where new files of a table arrive; with
``availableNow`` the stream processes what is there and stops, and a later
run with the same checkpoint picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import records as R
from cograph.plans.ingest import INGEST_MATCH_FILES_SQL, INGEST_PLAYER_FILES_SQL
from cograph.plans.records import CURRENT_MATCHES_SQL, FILTERED_MATCH_COUNT_SQL, PLAYER_RECORDS_SQL
from cograph.plans.scoring import WEIGHTED_MATCH_SCORES_SQL
from cograph.sources import uploads as U
from cograph.session import work_dir
from cograph.streaming import jobs as J


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    out = work_dir(spark, f"streams/{name}")
    return out, f"{out}/_checkpoint"


def stream_match_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving match file lines parsed continuously; good rows keyed by file and line."""
    out, ckpt = _dirs(spark, "match_lines")
    J.ingest_lines_stream(spark, base_dir, "match_file_lines", U.MATCH_FORMAT, out, ckpt)
    return J.parsed_rows(spark, out).select(
        "file_name", "line_no", "match_id", "start_time", "duration", "radiant_win")


def stream_player_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving player file lines parsed continuously; good rows keyed by file and line."""
    out, ckpt = _dirs(spark, "player_lines")
    J.ingest_lines_stream(spark, base_dir, "player_file_lines", U.PLAYER_FORMAT, out, ckpt)
    return J.parsed_rows(spark, out).select(
        "file_name", "line_no", "match_id", "account_id", "gold_per_min", "deaths",
        "hero_damage", "tower_damage")


def stream_current_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every arriving match, late and corrected ones included."""
    out, ckpt = _dirs(spark, "current_matches")
    J.current_matches_stream(spark, base_dir, out, ckpt)
    return J.current_table(spark, out).select("match_id", "duration", "radiant_win",
                                              "ingested_at")


def stream_long_win_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of long radiant wins over the newest match versions."""
    out, ckpt = _dirs(spark, "long_wins")
    J.current_matches_stream(spark, base_dir, out, ckpt)
    return R.long_radiant_wins(J.current_table(spark, out))


def stream_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running meeting counts of every account pair as player records arrive."""
    out, ckpt = _dirs(spark, "pair_counts")
    J.pair_counts_stream(spark, base_dir, out, ckpt)
    return J.pair_count_table(spark, out)


def stream_match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-weight match scores revised as player records and match versions arrive."""
    matches_out, matches_ckpt = _dirs(spark, "score_matches")
    sums_out, sums_ckpt = _dirs(spark, "score_sums")
    J.current_matches_stream(spark, base_dir, matches_out, matches_ckpt)
    J.match_sums_stream(spark, base_dir, sums_out, sums_ckpt)
    current = J.current_table(spark, matches_out)
    return J.match_score_table(spark, sums_out, current, current.select("match_id")) \
        .select("match_id", "score", "predicted", F.col("actual"))


def _sql(columns: str, source: str) -> str:
    return f"SELECT {columns} FROM ({source})"


STREAM_MATCH_FILE_INGEST_SQL = _sql(
    "file_name, line_no, match_id, start_time, duration, radiant_win", INGEST_MATCH_FILES_SQL)
STREAM_PLAYER_FILE_INGEST_SQL = _sql(
    "file_name, line_no, match_id, account_id, gold_per_min, deaths, hero_damage, tower_damage",
    INGEST_PLAYER_FILES_SQL)
STREAM_CURRENT_MATCHES_SQL = _sql("match_id, duration, radiant_win, ingested_at",
                                  CURRENT_MATCHES_SQL)
STREAM_LONG_WIN_COUNT_SQL = FILTERED_MATCH_COUNT_SQL
STREAM_PAIR_COUNTS_SQL = f"""
WITH e AS (SELECT match_id, account_id FROM ({PLAYER_RECORDS_SQL}) WHERE account_id IS NOT NULL)
SELECT a.account_id AS actor_a, b.account_id AS actor_b, count(*) AS n
FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id < b.account_id GROUP BY 1, 2
"""
STREAM_MATCH_SCORES_SQL = WEIGHTED_MATCH_SCORES_SQL
