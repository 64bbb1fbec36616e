"""Removal of byte strings that the corpus already has further up.

A suffix array would put equal strings side by side, but one over a whole corpus
fits no machine.  So the suffixes are sorted one bucket at a time.  A suffix of
interest begins a string of ``width`` bytes; its bucket is the string's anchor,
the least hash among the 24-byte groups in it, so equal strings meet in one
bucket.  Suffixes whose anchor occurs once repeat nothing and enter no bucket.

Inside a bucket suffixes are sorted by their leading and trailing 16 bytes.
Longer ties are settled by a difference cover: positions whose remainder modulo
13 is 0, 1, 3 or 9 are ranked once by the 84 bytes that follow.  Any two
suffixes have a shift below 13 that takes both to ranked positions, so one look
at two ranks compares the rest.  Large buckets are cut into blocks; what each
block has seen first is then compared across blocks by a hash of the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.llm import hashing as H
from cograph.llm.frames import order_id, stored

GROUP = 24  # bytes that make an anchor
EDGE = 16  # leading and trailing bytes that suffixes are sorted by
COVER, PERIOD = (0, 1, 3, 9), 13
RUN = 64  # suffixes with one anchor that travel as one row, at most
BLOCK = 2000  # such rows in a block, about
SORTED_AT_ONCE = 10_000
PLACE = ["place", "version"]  # order of the documents; the version tells texts with one id apart

# For two remainders, the shift that takes both positions into the cover.
SHIFT = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                   for b in range(PERIOD)] for a in range(PERIOD)])


def repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, for each
    row: ``doc_id``, ``n_bytes``, ``removed`` (maximal intervals of byte
    positions, end exclusive) and ``kept`` (the other bytes).  A null text is an
    empty one.  Equal rows count as one document; rows without an id come last.
    Strings are judged on the input, not on what is left.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", order_id().alias("place"), F.xxhash64("text").alias("version"))
    # Whole copies go as such; only the first document with a text is looked into.
    sizes = texts.select(*PLACE, F.octet_length("text").cast("long").alias("end"))
    originals = stored(sizes.groupBy("version").agg(F.min("place").alias("place")), "originals")
    copies = (sizes.join(originals.withColumnRenamed("place", "original"), "version").where(f"place > original and end >= {width}")
              .select(*PLACE, F.lit(0).cast("long").alias("start"), "end"))

    anchors = stored(texts.select("text", "version").mapInArrow(
        lambda batches: _anchors(batches, width), "anchor long, version long, again boolean"), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("version").alias("low"), F.max("version").alias("high"), F.max("again").alias("again"))
              .where("low < high or again").select("anchor", F.ceil(F.col("n") / BLOCK).cast("long").alias("blocks")))
    marks = stored(anchors.select("anchor", "version").join(stored(shared, "shared"), "anchor").groupBy("version")
                   .agg(F.collect_set(F.struct("anchor", "blocks")).alias("marks")).join(originals, "version")
                   .select(*PLACE, F.col("marks.anchor").alias("anchors"), F.col("marks.blocks").alias("blocks")), "marks")
    suffixes = texts.select("text", *PLACE).join(marks, PLACE).mapInArrow(
        lambda batches: _suffixes(batches, width), "anchor long, block long, blocks long, place long, version long, start long, string binary")
    sorted_once = stored(suffixes.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInArrow(
        lambda batches: _sort_buckets(batches, width), "place long, version long, start long, end long, open long"), "suffixes")
    # The first of its kind in a block is the first of all in one block only.
    order = F.struct(*PLACE, "start")
    later = (sorted_once.where("open is not null").withColumn("first", F.min(order).over(Window.partitionBy("open")))
             .where(order > F.col("first")).select(*PLACE, "start", "end"))
    spans = (sorted_once.where("open is null").select(*PLACE, "start", "end").unionAll(later).unionAll(copies)
             .groupBy(PLACE).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return texts.join(spans, PLACE, "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _window_anchors(chunk: H.Chunk, width: int) -> np.ndarray:
    return H.sliding_min(H.rolling(H.prefix_sums(H.BYTE_VALUES[chunk.data]), GROUP), width - GROUP + 1)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each text; ``again`` if one stands at several places in it."""
    for chunk in H.text_chunks(batches):
        at, _ = H.window_starts(chunk.bounds, width)
        if len(at):
            groups = H.rolling(H.prefix_sums(H.BYTE_VALUES[chunk.data]), GROUP)
            slide = width - GROUP + 1
            # A group is an anchor if the greatest least hash of the windows around it is its own.
            least = np.zeros(len(groups) + slide - 1, np.uint64)
            least[at + slide - 1] = H.sliding_min(groups, slide)[at]
            found = np.flatnonzero(groups == ~H.sliding_min(~least, slide))
            anchors, rows = groups[found], np.searchsorted(chunk.bounds, found, "right") - 1
            order = np.lexsort((anchors, rows))
            anchors, rows = anchors[order], rows[order]
            first = np.flatnonzero(_changes(anchors, rows))
            again = np.diff(np.append(first, len(anchors))) > 1
            yield pa.RecordBatch.from_arrays([
                H.signed(anchors[first]), chunk.rows.column("version").take(pa.array(rows[first])), pa.array(again)], ["anchor", "version", "again"])


def _suffixes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in H.text_chunks(batches):
        at, rows = H.window_starts(chunk.bounds, width)
        if not len(at):
            continue
        known, where = np.unique(H.list_values(chunk.rows.column("anchors")), return_index=True)
        blocks = np.asarray(chunk.rows.column("blocks").flatten())[where]
        anchors = _window_anchors(chunk, width)[at]
        first = np.flatnonzero(_changes(anchors, rows))
        sizes = np.diff(np.append(first, len(at)))
        parts = -(-sizes // RUN)
        first = np.repeat(first, parts) + RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        sizes = np.diff(np.append(first, len(at)))
        spot = np.minimum(np.searchsorted(known, anchors[first]), len(known) - 1)
        use = known[spot] == anchors[first]
        first, sizes, blocks = first[use], sizes[use], blocks[spot[use]]
        starts, owners = at[first], rows[first]
        lengths = sizes + width - 1
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        source = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        strings = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chunk.data[source])])
        place, version = (chunk.rows.column(c).take(pa.array(owners)) for c in PLACE)
        begin = starts - chunk.bounds[:-1][owners]
        spread = H.mix(np.asarray(place).view(np.uint64) * np.uint64(H.BASE) + begin.astype(np.uint64))
        yield pa.RecordBatch.from_arrays([
            H.signed(anchors[first]), pa.array((spread % blocks.astype(np.uint64)).astype(np.int64)), pa.array(blocks),
            place, version, pa.array(begin), strings], ["anchor", "block", "blocks", *PLACE, "start", "string"])


def _sort_buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Whole buckets at a time, several small ones together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SORTED_AT_ONCE:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            new = np.flatnonzero(_changes(np.asarray(rows.column("anchor")), np.asarray(rows.column("block"))))
            if new[-1]:
                yield from _repeats(rows.slice(0, new[-1]), width)
            held = [rows.slice(new[-1])]
    if held and sum(map(len, held)):
        yield from _repeats(pa.Table.from_batches(held).combine_chunks().to_batches()[0], width)


def _repeats(rows: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Spans of suffixes that aren't the first of their kind, and the first ones of cut buckets."""
    anchor, block, _, place, version, start = (np.asarray(rows.column(i)) for i in range(6))
    # In the order of their documents, so that the first of equals comes first.
    order = np.lexsort((start, version, place))
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.cumsum(_changes(place[order], version[order], start[order]))
    bucket = np.cumsum(_changes(anchor, block))

    # Most rows of a bucket are alike from end to end; one of each is enough to sort.
    text, offsets = _bytes(rows)
    name = H.spans_hash(H.prefix_sums(H.BYTE_VALUES[text]), offsets[:-1], offsets[1:])
    by = np.lexsort((rank, name, bucket))
    lead = np.flatnonzero(_changes(name[by], bucket[by]))
    first = by[np.repeat(lead, np.diff(np.append(lead, len(by))))]
    later = by[rank[by] > rank[first]]
    yield pa.RecordBatch.from_arrays([
        pa.array(place[later]), pa.array(version[later]), pa.array(start[later]), pa.array(start[later] + np.diff(offsets)[later]),
        pa.nulls(len(later), pa.int64())], [*PLACE, "start", "end", "open"])
    own = np.sort(by[lead])
    yield _sorted_repeats(rows.take(pa.array(own)), bucket[own], rank[own], width)


def _bytes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All strings of the rows in one, and where each begins."""
    strings = rows.column("string")
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(rows) + 1].astype(np.int64)
    return np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _sorted_repeats(rows: pa.RecordBatch, bucket: np.ndarray, rank: np.ndarray, width: int) -> pa.RecordBatch:
    _, _, blocks, place, version, start = (np.asarray(rows.column(i)) for i in range(6))
    text, offsets = _bytes(rows)
    at, row = H.window_starts(offsets, width)
    age = rank[row] * RUN + at - offsets[row]

    eight = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    keys = [eight[at + k] for k in (width - 8, width - EDGE, 8, 0)] + [bucket[row]]
    by = np.lexsort((age, *keys))
    same = ~_changes(*(k[by] for k in keys))
    ranks = _cover_ranks(text, width - EDGE)

    # Compare with the first suffix of each tie; those that differ tie among themselves next time.
    head = np.empty(len(at), np.int64)
    left = np.arange(len(at))
    tie = np.cumsum(~same)
    while len(left):
        lead = np.flatnonzero(_changes(tie))
        first = by[left[np.repeat(lead, np.diff(np.append(lead, len(left))))]]
        own = by[left]
        shift = SHIFT[at[own] % PERIOD, at[first] % PERIOD]
        equal = (own == first) | (ranks[at[own] + shift] == ranks[at[first] + shift])
        head[own[equal]] = first[equal]
        left, tie = left[~equal], tie[~equal]

    repeat = age > age[head]
    first, last, _ = H.runs(repeat, np.searchsorted(row, np.arange(len(rows) + 1)))
    # First ones of a bucket in several blocks stay open, under a hash of the whole string.
    openly = np.flatnonzero(~repeat & (blocks[row] > 1))
    name = H.rolling(H.prefix_sums(H.BYTE_VALUES[text]), width)[at[openly]]
    take = np.concatenate((first, openly))
    begin = start[row[take]] + at[take] - offsets[row[take]]
    size = np.concatenate((last - first, np.ones(len(openly), np.int64))) + width - 1
    opened = pa.array(np.concatenate((np.zeros(len(first), np.int64), name.view(np.int64))), mask=np.arange(len(take)) < len(first))
    return pa.RecordBatch.from_arrays([pa.array(place[row[take]]), pa.array(version[row[take]]), pa.array(begin), pa.array(begin + size), opened],
                                      [*PLACE, "start", "end", "open"])


def _cover_ranks(text: np.ndarray, size: int) -> np.ndarray:
    """At every position in the difference cover, a rank of the ``size`` bytes
    from there on.  Any order puts equals together, so the ranks are hashes."""
    hashes = H.rolling(H.prefix_sums(H.BYTE_VALUES[text]), size)
    return np.where(np.isin(np.arange(PERIOD), COVER)[np.arange(len(hashes)) % PERIOD], hashes, 0)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in H.text_chunks(batches):
        sizes = np.diff(chunk.bounds)
        spans = chunk.rows.column("starts"), chunk.rows.column("ends")
        counts = np.asarray(spans[0].value_lengths().fill_null(0))
        origin = np.repeat(chunk.bounds[:-1], counts)
        steps = np.zeros(len(chunk.data) + 1, np.int64)
        np.add.at(steps, np.asarray(spans[0].flatten()) + origin, 1)
        np.subtract.at(steps, np.asarray(spans[1].flatten()) + origin, 1)
        gone = np.cumsum(steps[:-1]) > 0
        first, last, begin = H.runs(gone, chunk.bounds)
        base = np.repeat(chunk.bounds[:-1], np.diff(begin))
        removed = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["start", "end"])
        kept = np.concatenate(([0], np.cumsum(~gone)))[chunk.bounds].astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(begin, pa.int32()), removed),
            pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(kept), pa.py_buffer(chunk.data[~gone])]),
        ], ["doc_id", "n_bytes", "removed", "kept"])
