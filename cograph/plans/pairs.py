"""Queries about accounts that play together: co-participants, pairs, contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import pairs as P
from cograph.operators.communities import find_communities
from cograph.operators import records as R
from cograph.plans.records import PLAYER_RECORDS_SQL
from cograph.session import tasks_for
from cograph.sources import tables as T

FOCUS_ACCOUNT = 1
SECOND_ACCOUNT = 2


def _known_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of match_players with a known account (copies harmless for distinct counts)."""
    return (T.match_players(spark, base_dir).select("match_id", "account_id")
            .filter(F.col("account_id").isNotNull()))


def _record_edges(spark: SparkSession, base_dir: str, tasks: int | None = None) -> DataFrame:
    return R.participation_edges(R.player_records(T.match_players(spark, base_dir), tasks))


CO_PARTICIPANTS_SQL = """
SELECT p.account_id, count(DISTINCT p.match_id) AS shared_matches
FROM match_players p
WHERE p.account_id IS NOT NULL AND p.account_id <> 1
  AND p.match_id IN (SELECT match_id FROM match_players WHERE account_id = 1)
GROUP BY p.account_id
"""


def co_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that played a match with account 1, with the number of shared matches."""
    return (P.co_participants(_known_rows(spark, base_dir), FOCUS_ACCOUNT)
            .orderBy("account_id"))


CO_PARTICIPANTS_FIRST10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS rank, account_id
FROM ({CO_PARTICIPANTS_SQL}) ORDER BY account_id LIMIT 10
"""


def co_participants_first10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten smallest co-participant ids of account 1, ranked."""
    return P.first_by_id(P.co_participants(_known_rows(spark, base_dir), FOCUS_ACCOUNT), 10)


SHARED_CONTACTS_SQL = """
WITH e AS (SELECT DISTINCT match_id, account_id FROM match_players WHERE account_id IS NOT NULL),
c AS (SELECT DISTINCT a.account_id AS who, b.account_id AS contact
      FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id <> b.account_id
      WHERE a.account_id IN (1, 2))
SELECT contact AS account_id FROM c WHERE who = 1
INTERSECT
SELECT contact FROM c WHERE who = 2
EXCEPT SELECT 1 EXCEPT SELECT 2
"""


def shared_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that played with both account 1 and account 2."""
    return P.shared_contacts(_known_rows(spark, base_dir), FOCUS_ACCOUNT, SECOND_ACCOUNT)


CO_PAIRS_SQL = f"""
WITH e AS (SELECT match_id, account_id, row_no FROM ({PLAYER_RECORDS_SQL})
           WHERE account_id IS NOT NULL)
SELECT a.match_id, a.account_id AS actor_a, b.account_id AS actor_b
FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id < b.account_id
"""


def co_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two edges of different accounts in the same match, as ordered pairs."""
    return P.co_pairs(_record_edges(spark, base_dir))


def _top_sql(where: str, having: str, limit: int) -> str:
    return f"""
WITH e AS (SELECT match_id, account_id FROM ({PLAYER_RECORDS_SQL})
           WHERE account_id IS NOT NULL {where}),
c AS (SELECT a.account_id AS actor_a, b.account_id AS actor_b, count(*) AS n
      FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id < b.account_id
      GROUP BY 1, 2 {having})
SELECT CAST(row_number() OVER (ORDER BY n DESC, actor_a, actor_b) AS INTEGER) AS rank,
       actor_a, actor_b, n
FROM c ORDER BY n DESC, actor_a, actor_b LIMIT {limit}
"""


RECURRING_PAIRS_MIN3_TOP5_SQL = _top_sql("", "HAVING count(*) >= 3", 5)


def recurring_pairs_min3_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five pairs that met most often, among pairs seen at least three times."""
    tasks = tasks_for(T.match_players(spark, base_dir))
    return P.top_pairs(P.pair_counts(_record_edges(spark, base_dir, tasks), min_count=3, tasks=tasks), 5)


TOP_PARTNERS_NO_ANONYMOUS_SQL = _top_sql("AND account_id <> 0", "", 5)


def top_partners_no_anonymous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five pairs of named accounts that met most often."""
    tasks = tasks_for(T.match_players(spark, base_dir))
    edges = P.without_anonymous(_record_edges(spark, base_dir, tasks))
    return P.top_pairs(P.pair_counts(edges, tasks=tasks), 5)


PAIR_COUNTS_DISTINCT_EDGES_SQL = """
WITH e AS (SELECT DISTINCT match_id, account_id FROM match_players WHERE account_id IS NOT NULL)
SELECT a.account_id AS actor_a, b.account_id AS actor_b, count(*) AS n
FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id < b.account_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def pair_counts_distinct_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs sharing at least three distinct matches."""
    tasks = tasks_for(T.match_players(spark, base_dir))
    edges = R.known_account_edges(T.match_players(spark, base_dir), tasks)
    return P.pair_counts(edges, min_count=3, tasks=tasks)


CONTACT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT match_id, account_id FROM match_players WHERE account_id IS NOT NULL),
c AS (SELECT a.account_id, count(DISTINCT b.account_id) AS contacts
      FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id <> b.account_id
      GROUP BY 1)
SELECT m.account_id, m.matches, coalesce(c.contacts, 0) AS contacts
FROM (SELECT account_id, count(DISTINCT match_id) AS matches FROM e GROUP BY 1) m
LEFT JOIN c USING (account_id)
"""


def contact_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: distinct matches and distinct accounts met."""
    return P.contact_counts(_known_rows(spark, base_dir), tasks_for(T.match_players(spark, base_dir)))


def approx_contact_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: exact matches and a sketch estimate of distinct contacts."""
    return P.approx_contact_counts(_known_rows(spark, base_dir), tasks=tasks_for(T.match_players(spark, base_dir)))


BEST_PARTNER_PER_ACCOUNT_SQL = """
WITH e AS (SELECT DISTINCT match_id, account_id FROM match_players
           WHERE account_id IS NOT NULL AND account_id <> 0),
c AS (SELECT a.account_id, b.account_id AS partner, count(*) AS shared
      FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id <> b.account_id
      GROUP BY 1, 2)
SELECT account_id, partner, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY shared DESC, partner) AS rn
  FROM c) WHERE rn = 1
"""


def best_partner_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every named account, the named account it shared most matches with."""
    tasks = tasks_for(T.match_players(spark, base_dir))
    return P.best_partner(R.named_edges(T.match_players(spark, base_dir), tasks), tasks)


def approx_top_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most frequent named pairs with their counts."""
    tasks = tasks_for(T.match_players(spark, base_dir))
    edges = P.without_anonymous(_record_edges(spark, base_dir, tasks))
    top = P.top_pairs(P.pair_counts(edges, tasks=tasks), 100)
    return top.select("actor_a", "actor_b", F.col("n").alias("n_est"))


def partner_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of named accounts, linked where they shared at least three matches."""
    tasks = tasks_for(T.match_players(spark, base_dir))
    edges = R.named_edges(T.match_players(spark, base_dir), tasks)
    return find_communities(P.pair_counts(edges, min_count=3, tasks=tasks))
