"""Queries for watching the feed: activity per day and results per character."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import activity as A
from cograph.operators.contact_days import contacts_by, daily_contacts
from cograph.plans.records import OUTCOME_SQL, PLAYER_RECORDS_SQL
from cograph.session import tasks_for, work_dir
from cograph.sources import store
from cograph.sources import tables as T

ACCOUNT_ACTIVITY_BY_DAY_SQL = """
WITH latest AS (
  SELECT match_id, CAST(start_time AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC NULLS LAST,
                                     start_time DESC NULLS LAST) AS rn FROM matches)
  WHERE rn = 1 AND start_time IS NOT NULL)
SELECT day, count(DISTINCT l.match_id) AS matches,
       count(DISTINCT account_id) FILTER (account_id <> 0) AS accounts
FROM latest l LEFT JOIN match_players p ON p.match_id = l.match_id
GROUP BY day
"""


def account_activity_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and distinct named accounts per day of match start."""
    return A.activity_by_day(T.matches(spark, base_dir), T.match_players(spark, base_dir))


HERO_WIN_RATES_SQL = f"""
WITH latest AS (
  SELECT match_id, won
  FROM (SELECT match_id, won, row_number() OVER (
          PARTITION BY match_id ORDER BY ingested_at DESC NULLS LAST, start_time DESC NULLS LAST,
                                         won DESC NULLS LAST) AS rn
        FROM (SELECT *, {OUTCOME_SQL} AS won FROM matches))
  WHERE rn = 1)
SELECT hero_id, count(*) FILTER ((player_slot < 128) = won) AS won,
       count(*) FILTER ((player_slot < 128) <> won) AS lost,
       count(*) FILTER ((player_slot < 128) = won) / count(*) AS win_rate
FROM ({PLAYER_RECORDS_SQL}) p JOIN latest l USING (match_id)
WHERE account_id <> 0 AND won IS NOT NULL AND player_slot IS NOT NULL
GROUP BY hero_id
"""


def hero_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per character, won and lost records of named accounts."""
    return A.hero_win_rates(T.matches(spark, base_dir), T.match_players(spark, base_dir))


def write_contact_days(matches: DataFrame, match_players: DataFrame, path: str) -> DataFrame:
    """The daily contact summaries, written to ``path`` and read from there."""
    return matches.sparkSession.read.parquet(store.write_table(daily_contacts(matches, match_players, tasks_for(match_players)), path))


def monthly_contacts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and estimated contacts of each account by month, from stored daily summaries."""
    days = write_contact_days(T.matches(spark, base_dir), T.match_players(spark, base_dir), work_dir(spark, "contact_days"))
    return contacts_by(days, F.trunc("day", "month").alias("month"), tasks=tasks_for(days))
