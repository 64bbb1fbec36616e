"""Communities of accounts that mostly play among themselves.

Modularity is raised by local moves, many at a time: every account looks at the
communities of its partners and joins the one where it gains most.  Accounts that
all move at once can swap places for ever, so a hash lets about half of them move in
each round.  When few move any more, communities become the accounts of a smaller
graph, and the same goes on there.  At the end accounts may move once more between
the final communities.  Each round is one pass over the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.session import saved

MOST_ROUNDS = 16  # of moves on one level
SETTLED = 0.002  # a level ends when a smaller share of its accounts moved in two rounds


def _move(nodes: DataFrame, links: DataFrame, total: float, turn: int) -> DataFrame:
    """``nodes`` (node, degree, community) after one round; ``moved`` marks who went elsewhere."""
    own = nodes.select(F.col("node").alias("a"), "degree", F.col("community").alias("own"))
    near = (links.join(nodes.select(F.col("node").alias("b"), "community"), "b")
            .groupBy("a", "community").agg(F.sum("weight").alias("inside")))
    stay = nodes.select(F.col("node").alias("a"), "community", F.lit(0).cast("bigint").alias("inside"))
    choices = near.unionByName(stay).groupBy("a", "community").agg(F.sum("inside").alias("inside"))
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    others = F.col("size") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0)
    gain = F.col("inside") - F.col("degree") * others / F.lit(float(total))
    best = (choices.join(own, "a").join(sizes, "community")
            .groupBy("a").agg(F.max(F.struct(gain.alias("gain"), (F.col("community") == F.col("own")).alias("stays"), "community")).alias("best"),
                              F.first("own").alias("own"), F.first("degree").alias("degree")))
    free = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0
    goes = free & (F.col("best.community") != F.col("own"))
    return best.select(F.col("a").alias("node"), "degree", F.when(goes, F.col("best.community")).otherwise(F.col("own")).alias("community"),
                       goes.alias("moved"))


def _settle(nodes: DataFrame, links: DataFrame, total: float, count: int) -> DataFrame:
    """Rounds of moves until few nodes move any more."""
    before = count
    for turn in range(MOST_ROUNDS):
        nodes = saved(_move(nodes, links, total, turn), "communities")
        moved = nodes.filter("moved").count()
        if moved + before <= SETTLED * count:
            break
        before = moved
    return nodes


def find_communities(pairs: DataFrame) -> DataFrame:
    """(account_id, community, size) for every account in ``pairs``.

    ``pairs`` has each linked pair once: ``actor_a``, ``actor_b`` and ``n``, the
    weight of the link.  A community is named after its smallest account.
    """
    ends = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col("n").alias("weight"))
                     for a, b in (("actor_a", "actor_b"), ("actor_b", "actor_a"))])
    links = all_links = saved(pairs.select(F.explode(ends).alias("link")).select("link.*"), "links")
    total = links.agg(F.sum("weight")).first()[0] or 0
    nodes = accounts = saved(links.groupBy("a").agg(F.sum("weight").alias("degree")).withColumnRenamed("a", "node"), "accounts")
    members = accounts.select(F.col("node").alias("account_id"), "node")
    everyone = count = accounts.count()
    while count:
        nodes = _settle(nodes.withColumn("community", F.col("node")), links, total, count)
        members = saved(members.join(nodes.select("node", "community"), "node").select("account_id", F.col("community").alias("node")), "members")
        merged = saved(nodes.groupBy("community").agg(F.sum("degree").alias("degree")).withColumnRenamed("community", "node"), "merged")
        left = merged.count()
        if left == count:
            break
        # Links inside a community no longer tell where it should go.
        names = nodes.select("node", "community")
        links = saved(links.join(names.toDF("a", "ca"), "a").join(names.toDF("b", "cb"), "b").filter("ca != cb")
                      .groupBy(F.col("ca").alias("a"), F.col("cb").alias("b")).agg(F.sum("weight").alias("weight")), "links")
        nodes, count = merged, left
    placed = accounts.join(members.toDF("node", "community"), "node")
    final = _settle(placed, all_links, total, everyone) if everyone else placed
    names = final.groupBy("community").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("size"))
    return final.join(names, "community").select(F.col("node").alias("account_id"), F.col("name").alias("community"), "size")
