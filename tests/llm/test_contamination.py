"""Benchmark hits against plain lists of words.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from cograph.llm import contamination, queries

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items) -> list[tuple]:
    def words(text):
        return WORD.findall((text or "").translate(SMALL))

    owners = defaultdict(set)
    for item, text in items:
        found = words(text)
        width = min(10, len(found))
        for at in range(len(found) - width + 1) if found else ():
            owners[tuple(found[at:at + width])].add(str(item))
    out = []
    for doc_id, text in docs:
        found, hit, own = words(text), set(), set()
        for width in {len(window) for window in owners}:
            for at in range(len(found) - width + 1):
                if tuple(found[at:at + width]) in owners:
                    own |= owners[tuple(found[at:at + width])]
                    hit.update(range(at, at + width))
        out.append((doc_id, len(found), len(hit), len(own), hashlib.sha256(",".join(sorted(own)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_hits_equal_brute_force(spark, tmp_path):
    draw = random.Random(5)
    vocabulary = ["a", "B", "Σ", "ΜΕΓΑΛΟΣ", "x1", "İ", "ß"]

    def text(most):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", "... ", ".", "\n"]) for _ in range(draw.randrange(most)))

    items = [(i, text(16)) for i in range(40)] + [(40, None), (41, "!"), (3, "a a a"), (42, "one two ΜΕΓΑΛΟΣΛΟΓΟΣ.qr " + "z " * 9)]
    docs = [(i, text(60)) for i in range(200)] + [(None, items[0][1]), (None, None), (7, ""), (8, items[42][1]), (9, f"- {items[-1][1].upper()}"), (9, "w " * 30_000)]
    docs[4:4] = [(1000 + i, f"{items[i][1]} {items[i + 1][1]}") for i in range(30)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = sorted((tuple(r) for r in queries.benchmark_hits(spark, str(tmp_path)).collect()), key=str)
    assert found == brute_force(docs, items) and sum(r[5] for r in found) > 30


def test_a_document_that_lists_the_benchmark(spark):
    items = spark.range(1000).selectExpr("id as item_id", "concat('What is the capital city of land number ', id, ' and how many people live in it today') as text")
    docs = items.selectExpr("1L as doc_id", "text").groupBy("doc_id").agg({"text": "collect_list"}).toDF("doc_id", "texts").selectExpr("doc_id", "array_join(texts, ' ') as text")
    row = contamination.contaminated_words(docs, items).where("size(hits) > 0").first()
    assert row.n_words == len(row.hits) == 17_000 and len(row.items) == 1000
