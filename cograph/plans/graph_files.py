"""Loading the participation graph from folders of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.plans.ingest import ingest_lines
from cograph.sources import store
from cograph.sources import uploads as U

ACCOUNT_MEASURES = ("gold_per_min", "deaths", "hero_damage", "tower_damage")


def edge_accounts(edges: DataFrame) -> DataFrame:
    """Per account: its edges, and the measures of its last one as a whole row."""
    last = F.max(F.struct("file_name", "line_no", *ACCOUNT_MEASURES)).alias("last")
    return (edges.groupBy("account_id").agg(F.count(F.lit(1)).alias("edges"), last)
            .select("account_id", "edges", *[F.col(f"last.{m}").alias(m) for m in ACCOUNT_MEASURES]))


def load_graph_from_files(spark: SparkSession, match_files: str, player_files: str, target: str) -> DataFrame:
    """Match, edge and account tables under ``target`` from two folders of CSV files.

    An edge is a good player line with an account, whose match has a good line
    too; repeated lines are edges of their own.  The last line of a match is the
    one kept.  Rejected lines of both kinds go to ``rejected`` with a reason.
    Every table is written once: a run over loaded tables writes nothing, and one
    after a stop writes what is missing.  Returns the account table.
    """
    base = target.rstrip("/")
    if not all(store.exists(spark, f"{base}/{t}") for t in ("matches", "edges", "accounts", "rejected")):
        matches, bad_matches = ingest_lines(U.read_upload_lines(spark, match_files), U.MATCH_FORMAT, f"{base}/match_lines")
        players, bad_players = ingest_lines(U.read_upload_lines(spark, player_files), U.PLAYER_FORMAT, f"{base}/player_lines")
        store.write_table(U.latest_upload_per_key(matches, ["match_id"]), f"{base}/matches")
        edges = players.filter(F.col("account_id").isNotNull()).join(
            spark.read.parquet(f"{base}/matches").select("match_id"), "match_id", "left_semi")
        store.write_table(edges, f"{base}/edges")
        store.write_table(edge_accounts(spark.read.parquet(f"{base}/edges")), f"{base}/accounts")
        store.write_table(bad_matches.unionByName(bad_players), f"{base}/rejected")
    return spark.read.parquet(f"{base}/accounts")
