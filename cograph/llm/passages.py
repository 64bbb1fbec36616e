"""Removal of passages that an earlier document already has.

Every window of ``width`` consecutive words has a Rabin-Karp hash, and Spark
finds the first document of each window.  Counting every window of a corpus
would shuffle a row per word.  So each window first names its anchor: the least
hash among the shorter word groups in it.  Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a document has few.  Only windows
whose anchor occurs in several documents can repeat; those alone are counted.
Windows that repeat merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm import hashing as H
from cograph.llm.frames import order_id, stored

ANCHOR_SHARE = 5  # an anchor has a fifth of a window's words


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut every word that lies in a window of ``width`` words which also starts
    in a document with a smaller id.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, for each
    row: ``doc_id``, ``n_words``, ``removed`` (maximal intervals of word
    positions, end exclusive) and ``kept_text`` (the other words joined by one
    space).  A null text has no words.  Rows that share an id count as one
    document; rows without an id come after all others.  Windows are judged on
    the input, not on what is left.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        order_id().alias("place"))
    anchors = stored(texts.select("place", "text").mapInArrow(
        lambda batches: _anchors(batches, width), "anchor long, place long"), "anchors")
    shared = stored(anchors.groupBy("anchor").agg(F.min("place").alias("low"), F.max("place").alias("high"))
                    .where("low < high").select("anchor"), "shared")
    marks = anchors.join(shared, "anchor").groupBy("place").agg(F.collect_set("anchor").alias("hashes"))
    windows = stored(texts.select("place", "text").join(marks, "place").mapInArrow(
        lambda batches: _windows(batches, width), "hash long, place long"), "windows")
    # As a table of its own, so that Spark can split the join where one window is everywhere.
    first = stored(windows.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                   .where("first < last").select("hash", "first"), "first_windows")
    repeats = (windows.join(first, "hash").where("place > first")
               .groupBy("place").agg(F.collect_list("hash").alias("hashes")))
    return texts.join(repeats, "place", "left").select("doc_id", "text", "hashes").mapInArrow(
        lambda batches: _cut(batches, width),
        "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string")


def _window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    group = max(width // ANCHOR_SHARE, 1)
    return H.sliding_min(H.rolling(H.prefix_sums(hashes), group), width - group + 1)


def _anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in H.text_chunks(batches):
        words = H.find_words(chunk)
        at, rows = H.window_starts(words.bounds, width)
        if len(at):
            anchors = _window_anchors(words.hashes(chunk.data), width)[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays(
                [H.signed(anchors[new]), chunk.rows.column("place").take(pa.array(rows[new]))], ["anchor", "place"])


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in H.text_chunks(batches):
        words = H.find_words(chunk)
        at, rows = H.window_starts(words.bounds, width)
        if len(at):
            hashes = words.hashes(chunk.data)
            found = np.isin(_window_anchors(hashes, width)[at], H.list_values(chunk.rows.column("hashes")))
            whole = H.rolling(H.prefix_sums(hashes), width)[at[found]]
            yield pa.RecordBatch.from_arrays(
                [H.signed(whole), chunk.rows.column("place").take(pa.array(rows[found]))], ["hash", "place"])


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in H.text_chunks(batches):
        words = H.find_words(chunk)
        gone = np.zeros(len(words.starts), dtype=bool)
        repeats = chunk.rows.column("hashes")
        marked = np.flatnonzero(np.asarray(repeats.is_valid()))
        if len(marked):
            whole = H.rolling(H.prefix_sums(words.hashes(chunk.data)), width)
            for row in marked:
                low, high = words.bounds[row], words.bounds[row + 1]
                own = H.list_values(repeats.slice(row, 1))
                starts = np.flatnonzero(np.isin(whole[low:max(high - width + 1, low)], own))
                gone[low:high] = H.covered(starts, width, high - low)
        first, last, begin = H.runs(gone, words.bounds)
        origin = np.repeat(words.bounds[:-1], np.diff(begin))
        spans = pa.StructArray.from_arrays([pa.array(first - origin), pa.array(last - origin)], ["start", "end"])
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column("doc_id"), pa.array(np.diff(words.bounds)),
            pa.ListArray.from_arrays(pa.array(begin, pa.int32()), spans), _joined(chunk, words, ~gone),
        ], ["doc_id", "n_words", "removed", "kept_text"])


def _joined(chunk: H.Chunk, words: H.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row with one space between them."""
    row = np.repeat(np.arange(len(chunk.rows)), np.diff(words.bounds))[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    more = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)
    steps = np.zeros(len(chunk.data) + 1, dtype=np.int8)
    steps[starts] += 1
    steps[ends + more] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8) > 0
    out = np.where(H.SPACES[chunk.data], np.uint8(0x20), chunk.data)[inside]
    sizes = np.bincount(row, weights=ends - starts + more, minlength=len(chunk.rows)).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(chunk.rows), pa.py_buffer(offsets), pa.py_buffer(out))
