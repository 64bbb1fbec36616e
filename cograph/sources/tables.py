"""Declared schemas and readers of the stored tables.

Every table is read with an explicit schema, never inferred, so types do not
depend on the data and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATCHES_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("tower_status_radiant", T.IntegerType()),
    T.StructField("tower_status_dire", T.IntegerType()),
    T.StructField("barracks_status_dire", T.IntegerType()),
    T.StructField("barracks_status_radiant", T.IntegerType()),
    T.StructField("first_blood_time", T.IntegerType()),
    T.StructField("game_mode", T.IntegerType()),
    T.StructField("radiant_win", T.StringType()),
    T.StructField("negative_votes", T.IntegerType()),
    T.StructField("positive_votes", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MATCH_PLAYERS_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("hero_id", T.IntegerType()),
    T.StructField("player_slot", T.IntegerType()),
    T.StructField("gold", T.IntegerType()),
    T.StructField("gold_spent", T.IntegerType()),
    T.StructField("gold_per_min", T.DoubleType()),
    T.StructField("xp_per_min", T.DoubleType()),
    T.StructField("kills", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("denies", T.IntegerType()),
    T.StructField("last_hits", T.IntegerType()),
    T.StructField("stuns", T.DoubleType()),
    T.StructField("hero_damage", T.DoubleType()),
    T.StructField("hero_healing", T.DoubleType()),
    T.StructField("tower_damage", T.DoubleType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("row_no", T.LongType()),
])

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ROUTE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("src_account", T.LongType()),
    T.StructField("dst_account", T.LongType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

MATCH_LOOKUPS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "matches": MATCHES_SCHEMA,
    "match_players": MATCH_PLAYERS_SCHEMA,
    "match_file_lines": FILE_LINES_SCHEMA,
    "player_file_lines": FILE_LINES_SCHEMA,
    "route_requests": ROUTE_REQUESTS_SCHEMA,
    "match_lookups": MATCH_LOOKUPS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "matches")


def match_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_players")


def match_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_file_lines")


def player_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "player_file_lines")


def route_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "route_requests")


def match_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_lookups")
