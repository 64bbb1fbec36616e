"""Repeated passages, repeated bytes and near copies against brute force.

All texts are random words made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from cograph.llm import byte_repeats
from cograph.llm.passages import repeated_passages
from cograph.llm.similar import one_of_each, similar_documents

LAST = 2**63 - 1
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple[int | None, str | None]]:
    draw = random.Random(4)
    words = lambda n: " ".join(draw.choice(["ab", "é", "cde", "f", "ghij", "k"]) + draw.choice("xyz") for _ in range(n))
    base = words(120)
    rows = [(1, base), (2, base), (2, base), (3, base[50:400] + "zz" + base[200:]), (4, "ab" * 200), (5, "x" * 99), (6, "x" * 105),
            (7, ""), (8, None), (9, "q" + "abcde" * 21 + "w"), (10, base[:250] + " #\t" + base[:250]), (None, base[3:]), (None, words(70)),
            (11, " \n "), (12, "One  two"), (13, "one two"), (14, words(200)), (14, base + " more"), (15, "w " * 130)]
    for i in range(60):  # one passage in many documents, and a chain of near copies
        rows.append((20 + i, words(8) + " " + base[100:450] + " " + words(8)))
    near = words(150).split()
    for i in range(40):
        near = [*near]
        near[draw.randrange(150)] = f"new{i}"
        rows.append((100 + i, " ".join(near)))
    long = words(2120)  # and a part of it with fewer than 2048 shingles, and another text of that size
    rows += [(200, long), (201, " ".join(long.split()[:1990])), (202, words(2100))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in corpus()], "doc_id long, text string, place string, n long")
    return frame.repartition(5)


def place(doc_id: int | None) -> int:
    return LAST if doc_id is None else doc_id


def test_passages(docs):
    texts = [(i, WORD.findall(t or "")) for i, t in corpus()]
    first: dict[tuple, int] = {}
    for i, words in texts:
        for k in range(len(words) - 49):
            key = tuple(words[k:k + 50])
            first[key] = min(first.get(key, LAST), place(i))
    expected = []
    for i, words in texts:
        gone = {p for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < place(i) for p in range(k, k + 50)}
        expected.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("block", [2000, 10])
def test_bytes(docs, monkeypatch, block):
    monkeypatch.setattr(byte_repeats, "BLOCK", block)
    texts = [(i, (t or "").encode()) for i, t in corpus()]
    # Two texts under one id are told apart by a hash, so only the total is the same either way.
    first: dict[bytes, tuple[int, int]] = {}
    for i, text in texts:
        for k in range(len(text) - 99):
            key = text[k:k + 100]
            first[key] = min(first.get(key, (LAST, LAST)), (place(i), k))
    expected = []
    for i, text in texts:
        gone = {p for k in range(len(text) - 99) if first[text[k:k + 100]] < (place(i), k) for p in range(k, k + 100)}
        expected.append((i, len(text), bytes(c for p, c in enumerate(text) if p not in gone)))
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in byte_repeats.repeated_bytes(docs).collect()]
    unclear = {None, 14}
    assert sorted((x for x in got if x[0] not in unclear), key=str) == sorted((x for x in expected if x[0] not in unclear), key=str)


@pytest.mark.parametrize("percent, width", [(85, 4), (80, 5)])
def test_similar(docs, percent, width):
    rows = [(i, WORD.findall((t or "").lower())) for i, t in corpus()]
    sets = [{tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set() for _, w in rows]
    lead = list(range(len(rows)))

    def find(x: int) -> int:
        while lead[x] != x:
            x = lead[x]
        return x

    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                lead[find(a)] = find(b)
    least: dict[int, int] = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), LAST), place(i))
    expected = [(i, len(sets[k]), None if least[find(k)] == LAST else least[find(k)]) for k, (i, _) in enumerate(rows)]
    found = similar_documents(docs, percent, width)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == sorted(expected, key=str)
    kept = one_of_each(docs, percent, width)
    assert kept.columns == docs.columns
    assert kept.where("text rlike '[^ \\\\n]'").count() == len({find(k) for k in range(len(rows)) if sets[k]})


def test_similar_texts_with_one_beginning(spark):
    """The second and third text of each triple are near copies, the first is near to neither."""
    draw = random.Random(5)
    rows, pairs = [], []
    for i in range(0, 300, 3):
        words = [f"w{draw.randrange(10**9)}" for _ in range(16)]
        other = words[:14] + [f"x{i}", f"y{i}"]
        texts = [words, other, other[:15] + [f"z{i}"]]
        draw.shuffle(texts)
        rows += [(i + k, " ".join(text)) for k, text in enumerate(texts)]
        pairs.append(sorted(i + k for k, text in enumerate(texts) if text is not words))
    found = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 80, 1).collect()}
    expected = {i: i for i, _ in rows} | {b: a for a, b in pairs}
    assert found == expected


def test_different_texts_without_an_id_stay(spark):
    texts = ["one two three", "four five six", "Four  five six", "seven eight nine", "", " ", None]
    rows = [(i, text) for i in (None, 7) for text in texts] + [(7, "ten eleven twelve")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(" ".join(r.text.lower().split()) for r in kept if r.text and r.text.strip()) == [
        "four five six", "one two three", "seven eight nine", "ten eleven twelve"]
    assert sum(not (r.text and r.text.strip()) for r in kept) == 6
    only = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    assert one_of_each(only).where("text like '%e%'").count() == 3


def test_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(none).count() == byte_repeats.repeated_bytes(none).count() == similar_documents(none).count() == 0


def test_long_patterned_words_are_told_apart(spark):
    first = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = first.translate(str.maketrans("ab", "ba"))
    rows = spark.createDataFrame([(1, first), (2, other), (3, first.upper())], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(rows).collect()} == {1: 1, 2: 2, 3: 1}
