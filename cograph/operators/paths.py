"""Depth-bounded shortest paths between accounts, many sources at once.

Accounts are linked when they share a match; one hop is one shared match.
The search is a multi-source breadth-first search in which sources travel
together as bits: sources are packed 64 to a ``word``, and every account
keeps, per word, a 64-bit mask of the sources that have reached it.  One
level of the search is two joins and two ``bit_or`` aggregations:

    frontier(account, word, mask) -> per (match, word): OR of member masks
                                  -> per (account, word): OR over its matches

minus the bits already seen.  The state therefore grows with accounts times
words, not with accounts times sources, and nothing is ever collected to the
driver except a per-level count.  Every level is checkpointed to the shared
folder, so lineage stays short and a lost executor costs one level at most.
(The bit-parallel frontier follows the multi-source BFS of Then et al.,
"The More the Merrier", VLDB 2014.)

Questions about single pairs of accounts are answered in ``routes``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.session import checkpoint

WORD_BITS = 64
BUCKET_SOURCES = 4096



def _bits_of(mask: str = "mask"):
    """Array column of the set bit numbers of a long mask."""
    return F.expr(f"filter(sequence(0, {WORD_BITS - 1}), b -> (shiftright({mask}, b) & 1) = 1)")


def _one_bit(bit: str):
    """Long with only bit number ``bit`` set."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), {bit})")


def assign_words(sources: DataFrame) -> DataFrame:
    """(source, word, bit): pack distinct sources 64 to a word.

    Sources are spread over buckets by hash; inside a bucket a row number by
    source id gives the bit, so no step holds all sources in one task.
    """
    distinct = sources.select("source").filter(F.col("source").isNotNull()).distinct()
    n = distinct.count()
    buckets = max(1, n // BUCKET_SOURCES)
    bucketed = distinct.withColumn("bucket", F.pmod(F.xxhash64("source"), F.lit(buckets)))
    rn = F.row_number().over(Window.partitionBy("bucket").orderBy("source")) - 1
    return (bucketed.withColumn("rn", rn)
            .select("source",
                    (F.col("bucket") * F.lit(1 << 32) + F.floor(F.col("rn") / WORD_BITS))
                    .cast("bigint").alias("word"),
                    (F.col("rn") % WORD_BITS).cast("int").alias("bit")))


@dataclass
class Search:
    """Result of a multi-source search.

    ``levels``: (account_id, word, level, mask) - the sources (as bits of
    ``word``) whose shortest distance to the account is exactly ``level``;
    level 0 holds each source itself.  ``words``: (source, word, bit).
    """

    levels: DataFrame
    words: DataFrame
    depth: int


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint(df)


def store_edges(edges: DataFrame) -> DataFrame:
    """(match_id, account_id) written once to the shared folder.

    A search reads its edges twice per level; stored, they are derived from the
    raw records only once.
    """
    return _checkpoint(edges.select("match_id", "account_id"))


def multi_source_search(edges: DataFrame, sources: DataFrame, max_depth: int) -> Search:
    """Breadth-first levels from every source up to ``max_depth`` hops.

    ``edges``: (match_id, account_id), distinct.  ``sources``: (source).
    """
    words = _checkpoint(assign_words(sources))
    seeds = words.groupBy(F.col("source").alias("account_id"), "word") \
        .agg(F.bit_or(_one_bit("bit")).alias("mask"))
    seeds = _checkpoint(seeds)
    level_tables = [seeds.withColumn("level", F.lit(0))]
    seen = seeds
    frontier = seeds
    depth = 0
    for level in range(1, max_depth + 1):
        by_match = (frontier.join(edges, "account_id")
                    .groupBy("match_id", "word").agg(F.bit_or("mask").alias("mask")))
        reach = (by_match.join(edges, "match_id")
                 .groupBy("account_id", "word").agg(F.bit_or("mask").alias("reach")))
        new = (reach.join(seen.withColumnRenamed("mask", "seen"), ["account_id", "word"], "left")
               .select("account_id", "word",
                       F.col("reach").bitwiseAND(
                           F.bitwise_not(F.coalesce(F.col("seen"), F.lit(0).cast("bigint"))))
                       .alias("mask"))
               .filter(F.col("mask") != 0))
        new = _checkpoint(new)
        depth = level
        level_tables.append(new.withColumn("level", F.lit(level)))
        seen = _checkpoint(seen.unionByName(new).groupBy("account_id", "word")
                           .agg(F.bit_or("mask").alias("mask")))
        frontier = new
        if new.isEmpty():
            break
    levels = level_tables[0]
    for t in level_tables[1:]:
        levels = levels.unionByName(t)
    return Search(levels=levels.select("account_id", "word", "level", "mask"),
                  words=words, depth=depth)


def hop_distances(edges: DataFrame, sources: DataFrame, max_depth: int = 3) -> DataFrame:
    """(source, account_id, hops): shortest hops from each source, at most max_depth.

    Every source has its own row with 0 hops, also without edges.
    """
    search = multi_source_search(store_edges(edges), sources, max_depth)
    bits = search.levels.select("account_id", "word", "level",
                                F.explode(_bits_of()).alias("bit"))
    return (bits.join(search.words, ["word", "bit"])
            .select("source", "account_id", F.col("level").cast("int").alias("hops")))


def hops_between(edges: DataFrame, src: int, dst: int, max_hops: int) -> int | None:
    """Fewest hops between two accounts, or None beyond ``max_hops``.

    Searches from both ends, always growing the smaller side by one hop, so
    neither side spreads over more than about half of the way.
    """
    if src == dst:
        return 0
    sides = [[edges.sparkSession.createDataFrame([(end,)], "account_id bigint")] for end in (src, dst)]
    sizes = [1, 1]
    for hops in range(1, max_hops + 1):
        k = sizes.index(min(sizes))
        matches = edges.join(sides[k][-1], "account_id", "left_semi").select("match_id").distinct()
        reached = edges.join(matches, "match_id", "left_semi").select("account_id").distinct()
        # Neighbours of a layer lie in it, in the one before or in the next one.
        for layer in sides[k][-2:]:
            reached = reached.join(layer, "account_id", "left_anti")
        reached = _checkpoint(reached)
        sides[k].append(reached)
        sizes[k] = reached.count()
        if sizes[k] == 0:
            return None
        if not reached.join(sides[1 - k][-1], "account_id", "left_semi").isEmpty():
            return hops
    return None


def reach_counts(edges: DataFrame, sources: DataFrame, max_depth: int = 3) -> DataFrame:
    """(source, reach): how many other accounts lie within ``max_depth`` hops.

    Counted straight from the level masks: per word, one sum per bit
    position, combined map-side.  No (source, account) pair is ever built.
    """
    search = multi_source_search(store_edges(edges), sources, max_depth)
    reached = search.levels.filter(F.col("level") > 0)
    per_bit = reached.groupBy("word").agg(
        *[F.sum(F.expr(f"shiftright(mask, {b}) & 1")).alias(f"b{b}") for b in range(WORD_BITS)])
    counts = per_bit.select("word", F.explode(F.array(
        *[F.struct(F.lit(b).alias("bit"), F.col(f"b{b}").alias("reach"))
          for b in range(WORD_BITS)])).alias("c")).select("word", "c.bit", "c.reach")
    return (search.words.join(counts, ["word", "bit"], "left")
            .select("source", F.coalesce(F.col("reach"), F.lit(0)).cast("bigint").alias("reach")))
