"""A trie of conversations by their shared beginnings.

Conversations are cut into shards by their ids.  In a shard, every pair of a
position and a turn has a bitmap of the conversations that have this turn there.
Walking down, the bitmap of a node and that of a next turn intersect in the
bitmap of the child; its bits counted are the child's conversations.

The same node may lie in several shards.  It then belongs to the shard with its
smallest conversation, where all nodes above it are found as well.  Each shard adds
up the subtrees over the nodes that belong to it, and only nodes in several shards
go through a last step that adds the shards' shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.expressions import WORD_PATTERN
from cograph.llm.frames import stored

SHARD_BITS = 10  # conversations in a shard, as a power of two
SENT_ROWS = 4096

LOCAL = ("shard long, at long, up long, last long, depth long, key binary, n long, first long, words long, inner boolean, ends array<long>")
PARTIAL = ("key binary, shard long, shared boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, ends array<long>")
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition, all with one value of ``column`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            values = np.asarray(batch.column(column))
            if held and held[-1].column(column)[0].as_py() != values[0]:
                yield _joined(held)
                held = []
            size = int(np.searchsorted(values, values[0], "right"))
            held.append(batch.slice(0, size))
            batch = batch.slice(size)
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _walk(shard: pa.RecordBatch) -> Iterator[tuple]:
    """The nodes of one shard, parents before children; ``last`` is set later."""
    ids = np.asarray(shard.column("conv_id"))
    turns, words = shard.column("turn_hash").to_pylist(), shard.column("words").to_pylist()
    begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])).tolist()
    convs = [int(ids[b]) for b in begins]
    # A conversation without turns has a single row, and no hash in it.
    bounds = [(begin + (turns[begin] is None), end) for begin, end in zip(begins, [*begins[1:], len(ids)])]
    postings: dict[tuple[int, bytes], int] = {}
    for bit, (begin, end) in enumerate(bounds):
        for position in range(end - begin):
            posting = (position, turns[begin + position])
            postings[posting] = postings.get(posting, 0) | 1 << bit

    at, stack = 0, [((1 << len(convs)) - 1, -1, 0, b"", 0)]
    while stack:
        members, up, depth, key, size = stack.pop()
        rest, ends, inner = members, [], []
        while rest:
            low = (rest & -rest).bit_length() - 1
            begin, end = bounds[low]
            if begin + depth == end:
                ends.append(convs[low])
                rest &= rest - 1
                continue
            turn = turns[begin + depth]
            child = members & postings[depth, turn]
            inner.append((child, at, depth + 1, blake2b(key + turn, digest_size=16).digest(), words[begin + depth]))
            rest &= ~child
        yield at, up, depth, key, members.bit_count(), convs[(members & -members).bit_length() - 1], size, bool(inner), ends
        stack += reversed(inner)
        at += 1


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow(LOCAL)
    for shard in _groups(batches, "shard"):
        nodes = list(_walk(shard))
        last = list(range(len(nodes)))
        for at, up, *_ in reversed(nodes):
            if up >= 0:
                last[up] = max(last[up], last[at])
        number = shard.column("shard")[0].as_py()
        for i in range(0, len(nodes), SENT_ROWS):
            yield _batch([(number, at, up, last[at], *rest) for at, up, *rest in nodes[i:i + SENT_ROWS]], schema)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's share in the figures of each of its nodes."""
    schema = _arrow(PARTIAL)
    for shard in _groups(batches, "shard"):
        up, last, first, words, n, lead = (np.asarray(shard.column(c)) for c in ("up", "last", "first", "words", "all_n", "all_first"))
        own = first == lead
        inner = np.asarray(shard.column("all_inner"))

        def summed(values: np.ndarray) -> pa.Array:
            sums = np.append(0, np.cumsum(values))
            return pa.array(sums[last + 1] - sums[:-1])

        children = np.bincount(up[1:][own[1:]], minlength=len(up))
        parents = pa.array(lead[np.maximum(up, 0)], mask=up < 0)
        yield pa.RecordBatch.from_arrays([
            *(shard.column(c) for c in ("key", "shard", "shared")), pa.array(lead), shard.column("depth"), parents, pa.array(n),
            pa.array(children), summed(own & ~inner), summed(np.where(own, (n - 1) * words, 0)), shard.column("ends")], schema=schema)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the shares of nodes in several shards.  The ids of conversations that
    end there are hashed as they come, shard by shard, and never held together."""
    schema = _arrow(NODE)
    out: list[tuple] = []
    key, node, sums, digest, comma = None, (), [0, 0, 0], sha256(), b""
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if key is not None:
                    out.append((*node, *sums, digest.hexdigest()))
                key, sums, digest, comma = row["key"], [0, 0, 0], sha256(), b""
                node = tuple(row[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs"))
            sums = [a + row[c] for a, c in zip(sums, ("n_children", "n_leaves", "saved_tokens"))]
            if row["ends"]:
                digest.update(comma + ",".join(map(str, row["ends"])).encode())
                comma = b","
        if len(out) >= SENT_ROWS:
            yield _batch(out, schema)
            out = []
    if key is not None:
        out.append((*node, *sums, digest.hexdigest()))
        yield _batch(out, schema)


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are in the order of ``turn``, null first.  Turns of equal number follow
    each other in an order that only their content sets.  Null roles and texts are
    empty ones.  ``without_turns`` has the ``conv_id`` of conversations that have no
    turn at all.  Rows without a ``conv_id`` are left out.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, itself included),
    ``saved_tokens`` (words that need no second encoding when conversations share
    this subtree's turns) and ``ends_sha256``, a digest of the ids that end here,
    ascending.  No conversations make no trie: an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text))).alias("turn_hash"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    if without_turns is not None:
        rows = rows.unionByName(without_turns.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    sharded = rows.where("conv_id is not null").withColumn("shard", F.shiftright("conv_id", SHARD_BITS))
    local = stored(_by(sharded, ["shard"], "conv_id", "turn", "turn_hash", run=_local_nodes, schema=LOCAL), "shard_tries")

    shared = local.groupBy("key").agg(F.sum("n").alias("all_n"), F.min("first").alias("all_first"), F.max("inner").alias("all_inner"),
                                      F.count("*").alias("shards")).where("shards > 1").drop("shards")
    known = local.join(shared, "key", "left").select(
        local["*"], F.col("all_n").isNotNull().alias("shared"), F.coalesce("all_n", "n").alias("all_n"),
        F.coalesce("all_first", "first").alias("all_first"), F.coalesce("all_inner", "inner").alias("all_inner"))
    parts = stored(_by(known, ["shard"], "at", run=_subtrees, schema=PARTIAL), "shard_sums")
    alone = parts.where("not shared").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.sha2(F.array_join("ends", ","), 256).alias("ends_sha256"))
    return alone.unionByName(_by(parts.where("shared"), ["key"], "shard", run=_merged, schema=NODE))


def _by(df: DataFrame, keys: list[str], *order: str, run: Callable, schema: str) -> DataFrame:
    """``run`` over partitions that hold all rows of a key, sorted by it and ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
