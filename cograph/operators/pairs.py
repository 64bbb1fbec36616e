"""Pair mining: which accounts take part in the same matches, and how often.

A match is small (a few player slots), so pairs are built by a self-join on
``match_id``.  Before the join every match is collapsed to one row per
account with its multiplicity (an account listed twice in a match has
multiplicity 2), so copies and double listings never multiply join rows;
the multiplicities multiply in the count instead.  Counts are aggregated
with map-side partial aggregation; top-k reports plan as
``TakeOrderedAndProject`` with a total order, so ties are deterministic.

Pairs are many times the rows that they come from.  For large tables, callers give the
number of ``tasks`` to deal them to (``session.tasks_for``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.operators.records import ANONYMOUS
from cograph.session import dealt

BUSY_MATCHES = 10_000


def match_members(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """(match_id, account_id, mult): edges of one account in one match, counted."""
    return (dealt(edges.select("match_id", "account_id"), tasks, "match_id").groupBy("match_id", "account_id")
            .agg(F.count(F.lit(1)).alias("mult")))


def _ordered_pairs(members: DataFrame) -> DataFrame:
    """Self-join of members on match with ``actor_a < actor_b``."""
    a = members.select("match_id", F.col("account_id").alias("actor_a"),
                       F.col("mult").alias("mult_a"))
    b = members.select("match_id", F.col("account_id").alias("actor_b"),
                       F.col("mult").alias("mult_b"))
    return a.join(b, (a.match_id == b.match_id) & (F.col("actor_a") < F.col("actor_b"))) \
        .select(a.match_id, "actor_a", "actor_b",
                (F.col("mult_a") * F.col("mult_b")).alias("n"))


def co_pairs(edges: DataFrame) -> DataFrame:
    """One row per two edges of different accounts in the same match.

    An account with two edges in a match pairs twice with each other account
    there, so the pair row is repeated ``mult_a * mult_b`` times.
    """
    pairs = _ordered_pairs(match_members(edges))
    return (pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
            .select("match_id", "actor_a", "actor_b"))


def pair_counts(edges: DataFrame, min_count: int = 1, tasks: int | None = None) -> DataFrame:
    """(actor_a, actor_b, n): number of co_pairs rows per pair, n >= min_count."""
    pairs = _ordered_pairs(match_members(edges, tasks)).select("actor_a", "actor_b", "n")
    counts = (dealt(pairs, tasks, "actor_a", "actor_b")
              .groupBy("actor_a", "actor_b").agg(F.sum("n").alias("n")))
    if min_count > 1:
        counts = counts.filter(F.col("n") >= min_count)
    return counts


def first_meetings(distinct_edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """(actor_a, actor_b, match_id): every pair that met, and the smallest match they share."""
    met = _ordered_pairs(distinct_edges.withColumn("mult", F.lit(1))).drop("n")
    return (dealt(met, tasks, "actor_a", "actor_b")
            .groupBy("actor_a", "actor_b").agg(F.min("match_id").alias("match_id")))


def top_pairs(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Top ``limit`` pairs by n desc, ties by actor_a then actor_b; rank from 1."""
    top = counts.orderBy(F.col("n").desc(), "actor_a", "actor_b").limit(limit)
    order = Window.orderBy(F.col("n").desc(), "actor_a", "actor_b")
    return top.select(F.row_number().over(order).alias("rank"), "actor_a", "actor_b",
                      F.col("n").cast("bigint").alias("n"))


def without_anonymous(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("account_id") != ANONYMOUS)


def co_participants(edges: DataFrame, account: int) -> DataFrame:
    """Other accounts sharing a match with ``account``; shared = distinct matches."""
    own = edges.filter(F.col("account_id") == account).select("match_id").distinct()
    return (edges.join(own, "match_id", "left_semi")
            .filter(F.col("account_id") != account)
            .groupBy("account_id")
            .agg(F.countDistinct("match_id").alias("shared_matches")))


def first_by_id(df: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` smallest account ids with rank 1 for the smallest."""
    top = df.select("account_id").orderBy("account_id").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("account_id")).alias("rank"),
                      "account_id")


def contacts_of(edges: DataFrame, account: int) -> DataFrame:
    return co_participants(edges, account).select("account_id")


def shared_contacts(edges: DataFrame, a: int, b: int) -> DataFrame:
    """Accounts that met both ``a`` and ``b``, excluding ``a`` and ``b``."""
    both = contacts_of(edges, a).join(contacts_of(edges, b), "account_id", "left_semi")
    return both.filter(~F.col("account_id").isin(a, b))


def directed_contacts(edges: DataFrame) -> DataFrame:
    """(account_id, contact) once per match the two share, both directions."""
    members = edges.select("match_id", "account_id").distinct()
    pairs = _ordered_pairs(members.withColumn("mult", F.lit(1)))
    # Both directions come out of one join row, so the self-join runs once.
    both = F.explode(F.array(
        F.struct(F.col("actor_a").alias("account_id"), F.col("actor_b").alias("contact")),
        F.struct(F.col("actor_b").alias("account_id"), F.col("actor_a").alias("contact"))))
    return (pairs.select("match_id", both.alias("d"))
            .select("match_id", "d.account_id", "d.contact"))


def contact_counts(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per account: distinct matches played and distinct other accounts met."""
    members = dealt(edges.select("match_id", "account_id"), tasks, "match_id").distinct()
    matches = members.groupBy("account_id").agg(F.count("match_id").alias("matches"))
    pairs = _ordered_pairs(members.withColumn("mult", F.lit(1))).select("actor_a", "actor_b")
    # A pair that met is a contact of both its accounts.
    contacts = (dealt(pairs, tasks, "actor_a", "actor_b").distinct()
                .select(F.explode(F.array("actor_a", "actor_b")).alias("account_id"))
                .groupBy("account_id").agg(F.count(F.lit(1)).alias("contacts")))
    return (matches.join(contacts, "account_id", "left")
            .select("account_id", "matches",
                    F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint").alias("contacts")))


def approx_contact_counts(edges: DataFrame, rsd: float = 0.01,
                          exact_below: int = 64, tasks: int | None = None) -> DataFrame:
    """Per account: exact match count and an estimate of distinct contacts.

    Contacts are estimated with a HyperLogLog++ sketch.  Where the estimate
    is small (at most ``exact_below``) the exact count replaces it, computed
    only over those small accounts, so small values are exact.

    A sketch takes some 13 KB, so with ``tasks`` each account has its sketch in one task
    alone.  Only the few accounts of very many matches are sketched in every task; these
    sketches merge, so no such account goes whole to one task.
    """
    edges = dealt(edges.select("match_id", "account_id"), tasks, "match_id").distinct()
    matches = edges.groupBy("account_id").agg(F.count("match_id").alias("matches"))
    directed = directed_contacts(edges)

    def estimated(contacts: DataFrame) -> DataFrame:
        return contacts.groupBy("account_id").agg(F.approx_count_distinct("contact", rsd).alias("est"))

    if tasks is None:
        estimate = estimated(directed)
    else:
        busy = matches.filter(F.col("matches") > BUSY_MATCHES).select("account_id")
        others = directed.join(busy, "account_id", "left_anti").select("account_id", "contact")
        estimate = (estimated(dealt(others, tasks, "account_id"))
                    .unionByName(estimated(directed.join(busy, "account_id", "left_semi"))))
    small = estimate.filter(F.col("est") <= exact_below).select("account_id")
    exact_small = (dealt(directed.join(small, "account_id", "left_semi").select("account_id", "contact"), tasks, "account_id", "contact")
                   .distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias("exact")))
    return (matches.join(estimate, "account_id", "left")
            .join(exact_small, "account_id", "left")
            .select("account_id", "matches",
                    F.coalesce("exact", "est", F.lit(0)).cast("bigint").alias("contacts_est")))


def best_partner(distinct_edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """For each account, the account sharing most distinct matches; ties to smaller id."""
    met = _ordered_pairs(distinct_edges.withColumn("mult", F.lit(1))).select("actor_a", "actor_b")
    pairs = (dealt(met, tasks, "actor_a", "actor_b")
             .groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("shared")))
    # Each pair counts for both of its accounts; one pass emits both rows.
    both = (pairs.select(F.explode(F.array(
                F.struct(F.col("actor_a").alias("account_id"),
                         F.col("actor_b").alias("partner"), "shared"),
                F.struct(F.col("actor_b").alias("account_id"),
                         F.col("actor_a").alias("partner"), "shared"))).alias("d"))
            .select("d.account_id", "d.partner", "d.shared"))
    best = dealt(both, tasks, "account_id").groupBy("account_id").agg(
        F.min(F.struct((-F.col("shared")).alias("neg"), F.col("partner"))).alias("b"))
    return best.select("account_id", F.col("b.partner").alias("partner"),
                       (-F.col("b.neg")).cast("bigint").alias("shared"))
