"""Groups of documents whose word shingles overlap almost wholly.

A grouped prefix join.  The shingles of a set are put into one order for the
whole corpus, with widespread shingles last.  Sets that are similar enough must
share one of their first shingles, their prefixes.  Equal sets count as one, and
sets of equal size and prefix form a group.  Groups are paired by the shingles in
their prefixes; pairs that sizes, positions or parity bits rule out go; the rest
are expanded to their members and compared in full.

A shingle that a thousand near copies share would give half a million pairs.  So
the first pass pairs every group only with the leading one for each shingle.
That links most copies.  A second pass pairs what shares a shingle or a group but
is still in different components, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm import hashing as H
from cograph.llm.components import components
from cograph.llm.frames import LAST_ID, order_id, stored

# Which shingles are widespread only sets the order, never the result.
COUNTED_AT_ONCE = 1 << 21
WIDESPREAD_FROM = 4  # times in one such batch, about one document in a thousand
MOST_WIDESPREAD = 1 << 18
FLAG_BITS = 22
PARITY_BITS = 1024  # at least; larger sets have a bit for every shingle
NEEDED_BITS = 25


def _shingles(chunk: H.Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the row of each; a short text is one shingle."""
    words = H.find_words(chunk)
    sums = H.prefix_sums(words.hashes(chunk.data, folded=True))
    at, rows = H.window_starts(words.bounds, width)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    starts = np.concatenate((at, words.bounds[short]))
    ends = np.concatenate((at + width, words.bounds[short + 1]))
    return H.spans_hash(sums, starts, ends), np.concatenate((rows, short))


def _sets(chunk: H.Chunk, width: int, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row in corpus order, and where each row begins."""
    hashes, rows = _shingles(chunk, width)
    last = widespread[hashes >> np.uint64(64 - FLAG_BITS)].astype(np.uint64)
    hashes = hashes >> np.uint64(2) | last << np.uint64(62)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(chunk.rows) + 1))


def _find_widespread(texts: DataFrame, width: int) -> np.ndarray:
    """Flags by the first bits of a hash, set for shingles that many documents have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(held: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([H.signed(found[n >= WIDESPREAD_FROM]), pa.array(n[n >= WIDESPREAD_FROM])], ["hash", "n"])

        held, size = [], 0
        for chunk in H.text_chunks(batches):
            held.append(_shingles(chunk, width)[0])
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield often(held)
                held, size = [], 0
        if held:
            yield often(held)

    top = (texts.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "hash").limit(MOST_WIDESPREAD).select("hash").toPandas()["hash"].to_numpy(np.int64))
    flags = np.zeros(1 << FLAG_BITS, dtype=bool)
    flags[top.view(np.uint64) >> np.uint64(64 - FLAG_BITS)] = True
    return flags


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have at least
    ``percent`` of their union in common, and follow the links.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, for each
    row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, its own included; further ``version``, a hash of the text, and
    ``leads``, true for one text of each component.  A text of fewer words is one shingle.  A
    null text or one without words links with nothing.  A row without an id is
    linked like any other; its component has a null id if no row in it has one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", order_id().alias("place"),
                        F.xxhash64("text").alias("version"))
    flags = np.packbits(_find_widespread(texts, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widespread = np.unpackbits(flags).view(bool)
        for chunk in H.text_chunks(batches):
            sets, bounds = _sets(chunk, width, widespread)
            sizes = np.diff(bounds)
            name = H.spans_hash(H.prefix_sums(H.mix(sets)), bounds[:-1], bounds[1:])
            first = np.where(sizes > 0, sizes + (-percent * sizes // 100) + 1, 0)
            ends = np.cumsum(first)
            at = np.repeat(bounds[:-1] - ends + first, first) + np.arange(ends[-1])
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), H.signed(sets[at]))
            room = 1 << np.ceil(np.log2(np.maximum(sizes, PARITY_BITS))).astype(np.int64)
            begin = np.append(0, np.cumsum(room))
            bits = np.repeat(begin[:-1], sizes) + (sets & np.repeat(room - 1, sizes).astype(np.uint64)).astype(np.int64)
            odd = np.packbits(np.bincount(bits, minlength=begin[-1]) & 1).view(np.int64)
            parity = pa.ListArray.from_arrays(pa.array(begin // 64, pa.int32()), pa.array(odd))
            yield pa.RecordBatch.from_arrays(
                [*map(chunk.rows.column, ("doc_id", "place", "version")), pa.array(sizes), H.signed(name), prefix, parity],
                ["doc_id", "place", "version", "n", "node", "prefix", "parity"])

    signed = stored(texts.mapInArrow(sign, "doc_id long, place long, version long, n long, node long, prefix array<long>, parity array<long>"), "signatures")
    # Equal sets are one node, and nodes with equal sizes and prefixes one group.
    nodes = signed.where("n > 0").groupBy("node").agg(F.min(F.struct("place", "version")).alias("first"), F.first("n").alias("n"),
                                                         F.first("prefix").alias("prefix"), F.first("parity").alias("parity"))
    nodes = stored(nodes.select("node", "first.place", F.xxhash64("first.place", "first.version").alias("source"), "n",
                                F.xxhash64("n", "prefix").alias("group"), "prefix", "parity"), "nodes")
    members = nodes.select("group", "node", "place", "n")
    groups = members.groupBy("group").agg(F.min(F.struct("place", "node")).alias("lead"), F.count("*").alias("size"))
    tokens = nodes.join(groups, "group").where("node = lead.node").select("group", "node", "place", "n", F.posexplode("prefix").alias("at", "token"))
    several = tokens.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    shared = stored(tokens.join(several.select("token"), "token"), "tokens")

    def possible(a: str, b: str) -> str:
        """What two sets have left from a common shingle on can reach the overlap they need."""
        return f"least({a}.n - {a}.at, {b}.n - {b}.at) * {100 + percent} >= {percent} * ({a}.n + {b}.n)"

    leaders = shared.groupBy("token").agg(F.min(F.struct("place", "group", "node", "n", "at")).alias("a"))
    led = (shared.select("token", F.struct("group", "n", "at").alias("b")).join(leaders, "token")
           .where("a.group != b.group").where(possible("a", "b")).select(F.col("a.node").alias("a"), F.col("b.group").alias("group"))
           .unionAll(groups.where("size > 1").select(F.col("lead.node").alias("a"), "group")).distinct())
    pairs = (led.join(members.select("group", F.col("node").alias("b")), "group").where("a != b").select("a", "b"))
    links = _verified(pairs, nodes, texts, percent, width, flags)

    found = components(links)
    part = F.coalesce("component", "node")
    # Members of one group share their whole prefix; they meet once, under the group itself.
    inside = groups.where("size > 1").select(F.col("group").alias("token"), "group", F.lit(0).alias("at"))
    spread = (shared.select("token", "group", "at").unionAll(inside).join(members.select("group", "node", "n"), "group")
              .join(found, "node", "left").select("token", "group", "node", "n", "at", part.alias("part")))
    mixed = spread.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    rest = spread.join(mixed, "token")
    across = (rest.alias("a").join(rest.alias("b"), "token").where("a.part < b.part")
              .where("a.group != b.group or a.group = token").where(possible("a", "b"))
              .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    across = _verified(across, nodes, texts, percent, width, flags)
    found = components(found.toDF("a", "b").unionAll(across))

    # A component is named after its smallest document, whose first text leads it.
    named = nodes.select("node", "place", "source").join(found, "node", "left").withColumn("part", part)
    leads = named.groupBy("part").agg(F.min(F.struct("place", "source")).alias("lead"))
    return (signed.withColumn("node", F.expr("if(n > 0, node, null)"))
            .join(named.join(leads, "part").select("node", "lead"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.nullif(F.coalesce("lead.place", "doc_id"), F.lit(LAST_ID)).alias("component_id"), "version",
                    F.coalesce(F.xxhash64("place", "version") == F.col("lead.source"), F.lit(True)).alias("leads")))


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document of every component; all its columns stay.
    Texts without words belong to no component and stay, equal rows once."""
    found = similar_documents(docs, percent, width).where("leads").select(order_id().alias("_place"), F.col("version").alias("_version"))
    keys = {"_place": order_id(), "_version": F.xxhash64("text")}
    return (docs.withColumns(keys).join(found, ["_place", "_version"], "left_semi")
            .dropDuplicates(["_place", "_version"]).drop("_place", "_version"))


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, width: int, flags: np.ndarray) -> DataFrame:
    """Those of the node pairs ``a``, ``b`` whose whole sets are similar enough."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widespread = np.unpackbits(flags).view(bool)
        for chunk in H.text_chunks(batch.filter(pa.array(_flagged(needed, np.asarray(batch.column("source"))))) for batch in batches):
            sets, bounds = _sets(chunk, width, widespread)
            yield pa.RecordBatch.from_arrays([chunk.rows.column("source"), pa.BinaryArray.from_buffers(
                pa.binary(), len(chunk.rows), [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(sets)])], ["source", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("own"), batch.column("other")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate((a, b)))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # A shingle that only one set has flips one bit, so the bits that differ are
    # never more than the shingles that differ.  The larger of two bit sets is
    # folded to the size of the smaller one.
    own, other = (nodes.select(F.col("node").alias(x), F.struct("n", "parity").alias(f"of_{x}")) for x in ("a", "b"))
    folded = "if(size({0}) > size({1}), zip_with(slice({0}, 1, size({1})), slice({0}, size({1}) + 1, size({1})), (x, y) -> x ^ y), {0})"
    a, b = folded.format("of_a.parity", "of_b.parity"), folded.format("of_b.parity", "of_a.parity")
    pairs = stored(pairs.join(own, "a").join(other, "b").where(f"""
        greatest(size(of_a.parity), size(of_b.parity)) > 2 * least(size(of_a.parity), size(of_b.parity)) or
        aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x) * {100 + percent}
        <= {100 - percent} * (of_a.n + of_b.n)""").select("a", "b"), "pairs")
    sources = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "source"), "node"), "sources")
    needed = _flags_of(sources)
    sets = stored(texts.select(F.xxhash64("place", "version").alias("source"), "text").mapInArrow(collect, "source long, hashes binary")
                  .join(sources, "source").select("node", "hashes"), "sets")
    return stored(pairs.join(sets.toDF("a", "own"), "a").join(sets.toDF("b", "other"), "b").mapInArrow(compare, "a long, b long"), "verified")


def _flags_of(sources: DataFrame) -> np.ndarray:
    """A bit set of fixed size that spares most other texts the way to the join.
    If it fills up, more texts than needed are joined, never fewer."""
    words = (sources.groupBy(F.expr(f"source >> 6 & {(1 << NEEDED_BITS - 6) - 1}").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(source & 63 as int)))").alias("bits")).toPandas())
    flags = np.zeros(1 << NEEDED_BITS - 6, dtype=np.int64)
    flags[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return flags


def _flagged(flags: np.ndarray, sources: np.ndarray) -> np.ndarray:
    return (flags[sources >> 6 & len(flags) - 1] >> (sources & 63) & 1).astype(bool)
