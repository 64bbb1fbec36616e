"""Finding and masking personal data.

Mail and network addresses, payment cards and phone numbers have formats.
Other identifiers are known by what people write before them.  The formatted
ones are the seeds: the labels and words in front of them ("phone:", "number is")
become patterns.  Spark scores labels by the values that follow them, and values by the
labels in front of them, in turns.  A value after a trusted label is personal
data whatever its format.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.frames import carried, sent_text, stored, text_column, with_carried

KINDS = ("email", "ip", "card", "phone", "labelled")
ROUNDS = 3
LEAST_VALUES = 5  # different ones that must follow a label
LEAST_TRUST = 0.8
MOST_SENT = 100_000  # labels that every task gets; more are joined by a shuffle

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
VALUE = re.compile(r"[\w@.+/-]++")
DIGIT = re.compile(r"[0-9]")
Span = tuple[int, int, int]  # kind (its place in KINDS), start, end


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, (done := domain.end())
        at = text.find("@", max(done, at + 1))


def _addresses(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        parts = run[0].split(".") if run.end() - run.start() >= 7 else ()
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                yield 1, start, end
            start = end + 1


def _valid_card(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def formatted_spans(text: str) -> list[Span]:
    """Personal data with a known format, by kind and start."""
    found = [*_emails(text), *_addresses(text)]
    for run in SPACED.finditer(text):
        if run.end() - run.start() >= 16:
            digits = run[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _valid_card(digits):
                found.append((2, *run.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def _labelled_values(text: str) -> Iterator[tuple[str, int, int]]:
    """Every value with a digit and what is written before it, in lower case: the word
    in front of a sign ("phone:"), or else the last two words ("number is")."""

    def back(at: int, fits: Callable[[str], bool], most: int | None = None) -> int:
        end = 0 if most is None else max(0, at - most)
        while at > end and fits(text[at - 1]):
            at -= 1
        return at

    digit = DIGIT.search(text)
    while digit:
        start, end = back(digit.start(), _in_value), VALUE.match(text, digit.start()).end()
        digit = DIGIT.search(text, end)
        gap = back(start, " \"'".__contains__, 2)
        if end - start < 5 or not gap:
            continue
        if text[gap - 1] in ":=#":
            last = back(gap - 1, str.isspace)
            label = text[back(last, str.isalpha):last]
            if len(label) >= 2:
                yield label.lower(), start, end
        elif gap < start:
            second = back(gap, str.isalpha)
            between = back(second, str.isspace)
            first = back(between, str.isalpha)
            if first < between < second < gap:
                yield f"{text[first:between]} {text[second:gap]}".lower(), start, end


def _in_value(c: str) -> bool:
    return c.isalnum() or c in "_@.+/-"


def learn_labels(docs: DataFrame) -> list[str] | DataFrame:
    """Labels that personal data follows, learned from the ``text`` of all documents.
    More than a task should hold come as a table with the column ``label``."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                labelled = list(_labelled_values(text)) if text else ()
                seeds = [(s, e) for _, s, e in formatted_spans(text)] if labelled else ()
                rows += [(label, text[start:end], float(any(s < end and start < e for s, e in seeds))) for label, start, end in labelled]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))],
                                             ["label", "value", "seed"])

    links = stored(docs.select("text").mapInArrow(pairs, "label string, value string, seed double")
                   .groupBy("label", "value").agg(F.max("seed").alias("seed")), "labels")
    scored = links.withColumn("score", F.col("seed"))
    for turn in range(ROUNDS):
        labels = scored.groupBy("label").agg(F.avg("score").alias("trust"), F.count("*").alias("n")).where(F.col("n") >= LEAST_VALUES)
        if turn < ROUNDS - 1:
            values = links.join(labels, "label").groupBy("value").agg(F.max("trust").alias("trust"))
            scored = links.join(values, "value", "left").select(
                "label", "value", F.greatest("seed", F.coalesce("trust", F.lit(0.0))).alias("score"))
    trusted = stored(labels.where(F.col("trust") >= LEAST_TRUST).select("label"), "trusted_labels")
    return trusted if trusted.count() > MOST_SENT else [row.label for row in trusted.collect()]


def _with_labels(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Adds ``labels``, those of the trusted ones that the text has, or null."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({label for label, _, _ in _labelled_values(text)}) if text else [] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("version"), pa.array(found, pa.list_(pa.string()))], ["version", "labels"])

    texts = texts.withColumn("version", F.xxhash64("text"))
    own = (texts.select("version", "text").mapInArrow(used, "version long, labels array<string>")
           .select("version", F.explode("labels").alias("label")).distinct().join(trusted, "label")
           .groupBy("version").agg(F.collect_list("label").alias("labels")))
    return texts.join(own, "version", "left").drop("version")


def find_personal_data(docs: DataFrame, labels: list[str] | DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``spans`` and ``masked`` for every row.

    A span has ``kind``, ``start`` and ``end`` in characters, by kind and start.
    ``masked`` is the text with the kind in brackets in place of each; of spans
    that overlap the first gives the name.  Takes ``doc_id`` and ``text``; other
    columns are ignored, but those named in ``keep`` come along in the struct
    ``kept``.  A null text has no spans and stays null.
    """
    joined = isinstance(labels, DataFrame)
    everywhere = frozenset() if joined else frozenset(labels)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                spans, masked = [], []
                own_labels = part.column("labels").to_pylist() if joined else repeat(everywhere)
                for text, trusted in zip(text_column(part).to_pylist(), own_labels):
                    own = formatted_spans(text) if text else []
                    if trusted and text:
                        taken = sorted((s, e) for _, s, e in own)
                        own += [(4, s, e) for label, s, e in _labelled_values(text)
                                if label in trusted and not any(a < e and s < b for a, b in taken)]
                    spans.append([{"kind": KINDS[k], "start": s, "end": e} for k, s, e in own])
                    masked.append(_mask(text, own))
                kept = [c for c in ("kept",) if c in part.schema.names]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(masked, pa.string()), *map(part.column, kept)], ["doc_id", "spans", "masked", *kept])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(["text"] if joined else sent_text(keep)), *carried(keep))
    if joined:
        texts = _with_labels(texts, labels)
    return texts.mapInArrow(find, with_carried(
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>, masked string", texts))


def _mask(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
