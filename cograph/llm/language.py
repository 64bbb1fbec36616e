"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit a binary classifier over hashed
byte trigrams tells the languages whose bit is set from the others.  Decoding
picks the codeword with the least total loss, in which bits that separate their
two sides better weigh more.  A small lead over the second language marks the
answer as ambiguous.  Fitting reads all labelled rows: tasks add up trigram
counts, and the driver receives one number per language and trigram bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm import hashing as H
from cograph.llm.frames import carried, sent_text, with_carried

BUCKETS = 1 << 15
EXHAUSTIVE_UP_TO = 6  # languages; more get random codes
RANDOM_BITS = 48
TRIGRAMS_THAT_COUNT = 200  # longer texts are no surer than this
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of 1 and -1
    weights: np.ndarray  # bits x (buckets + 1); the last bucket weighs nothing
    trust: np.ndarray  # bits


def _buckets(chunk: H.Chunk) -> np.ndarray:
    """Trigram bucket at every byte; where a trigram would leave its row, the last one."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    data = np.append(fold[chunk.data], np.zeros(2, np.uint32))
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    out = (grams >> np.uint32(17)).astype(np.int64)
    ends = chunk.bounds[1:][np.diff(chunk.bounds) > 0]
    out[ends - 1] = BUCKETS
    out[np.maximum(ends - 2, 0)] = BUCKETS
    return out


def _codes(n: int) -> np.ndarray:
    """Codewords as rows: all ways to split up to six languages in two, else random bits."""
    if n <= EXHAUSTIVE_UP_TO:
        splits = np.arange(1, max(2 ** (n - 1), 2))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(7)
    return np.stack([draw.permutation(np.where(np.arange(n) % 2, 1, -1)) for _ in range(RANDOM_BITS)], axis=1)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for chunk in H.text_chunks(batches):
            buckets = _buckets(chunk)
            labels = np.asarray(chunk.rows.column("lang").to_pylist(), dtype=object)
            per_byte = np.repeat(labels, np.diff(chunk.bounds)) if len(set(labels)) > 1 else None
            for label in set(labels):
                own = buckets if per_byte is None else buckets[per_byte == label]
                sums[label] = sums.get(label, 0) + np.bincount(own, minlength=BUCKETS + 1)[:BUCKETS]
        for label, totals in sums.items():
            at = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(totals[at])],
                                             ["lang", "bucket", "n"])

    rows = (labelled.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["bucket"].astype(int)] = rows["n"]
    codes = _codes(len(languages))
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)  # a common language outweighs none
    weights, trust = [], []
    for bit in codes.T:
        yes, no = (shares[bit == side].mean(axis=0) if (bit == side).any() else np.full(BUCKETS, 1 / BUCKETS) for side in (1, -1))
        weights.append(np.append(np.log(yes / no), 0.0))
        trust.append(((yes - no) * weights[-1][:-1]).sum())
    trust = np.asarray(trust)
    return LanguageModel(languages, codes, np.asarray(weights), trust / max(trust.sum(), 1e-9) * len(trust))


def has_letter(text: str) -> Column:
    """Whether the text in a column has a letter; a null one has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, least_lead: float = 0.2, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row.

    A null text, one without a letter, and any text under a model that has
    learned no language are ``und`` with score 0.  Only ``text`` is judged.  The
    columns named in ``keep`` come along in the struct ``kept``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.asarray([*model.languages, UNKNOWN], dtype=object)
        for chunk in H.text_chunks(batches):
            buckets = _buckets(chunk)
            sizes = np.diff(chunk.bounds)
            full = np.flatnonzero(sizes)
            margins = np.zeros((len(sizes), len(model.weights)))
            for bit, weights in enumerate(model.weights):
                if len(full):
                    margins[full, bit] = np.add.reduceat(weights[buckets], chunk.bounds[:-1][full])
            margins *= (np.minimum(sizes, TRIGRAMS_THAT_COUNT) / np.maximum(sizes, 1))[:, None]
            loss = np.stack([(np.logaddexp(0, -margins * code) * model.trust).sum(axis=1) for code in model.codes], axis=1)
            odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
            odds /= odds.sum(axis=1, keepdims=True)
            order = np.sort(odds, axis=1)
            lead = order[:, -1] - (order[:, -2] if odds.shape[1] > 1 else 0)
            known = np.asarray(chunk.rows.column("has_letter"))
            kept = [c for c in ("kept",) if c in chunk.rows.schema.names]
            yield pa.RecordBatch.from_arrays([
                chunk.rows.column("doc_id"), pa.array(names[np.where(known, odds.argmax(axis=1), -1)], pa.string()),
                pa.array(np.where(known, order[:, -1], 0.0)), pa.array(~known | (lead < least_lead)),
                *map(chunk.rows.column, kept),
            ], ["doc_id", "lang_pred", "score", "ambiguous", *kept])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *sent_text(keep), has_letter("text").alias("has_letter"), *carried(keep))
    if not model.languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"),
                            *[c for c in texts.columns if c == "kept"])
    return texts.mapInArrow(judge, with_carried("doc_id long, lang_pred string, score double, ambiguous boolean", texts))
