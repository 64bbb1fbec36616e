"""The mix of sources, against targets worked out one source at a time.  All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cograph.llm import curriculum

SCHEMA = "doc_id long, text string, source string, size string, number int"


def _targets(sizes: dict, most_uses: int) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most_uses * sizes[s] for s in full)
        open_weights = sum(w for s, w in weights.items() if s not in full)
        targets = {s: most_uses * sizes[s] if s in full else rest * w / open_weights for s, w in weights.items()}
        above = {s for s in weights if s not in full and targets[s] > most_uses * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    words = {"a": 900, "b": 5, "B": 40, "é": 1, "𝒳": 300, "none": 0, None: 60}
    rows = [(i, None if i % 17 == 0 else " \t".join(["w"] * draw.randrange(2 * words[s] // 20 + 1)), s, "x", 1)
            for i, s in enumerate(s for s in words for _ in range(20))]
    return spark.createDataFrame([*rows, rows[1], (None, "no id", "a", "x", 1), (900, "y " * 30_000, "long", "x", 1)], SCHEMA)


def test_every_source_reaches_its_target(docs, monkeypatch):
    monkeypatch.setattr(curriculum, "SLICE_ROWS", 3)
    found = curriculum.mix_sources(docs, keep=["source"]).collect()
    assert len(found) == docs.count()
    sizes: dict = defaultdict(int)
    taken: dict = defaultdict(int)
    for row in found:
        sizes[row.kept.source] += row.size
        taken[row.kept.source] += row.taken
        assert row.taken == sum(u.words for u in row.uses) <= 3 * row.size
    for source, target in _targets(sizes, 3).items():
        own = [r for r in found if r.kept.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in own) and taken[source] == pytest.approx(target, abs=0.51)


def test_a_rerun_over_other_partitions_agrees(docs):
    first, again = (sorted(map(str, curriculum.mix_sources(d).collect())) for d in (docs, docs.repartition(7)))
    assert first == again


def test_sources_follow_their_schedules(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'one two' as text", "cast(id % 2 as string) as source")
    fades, comes = ((0, 2), (0.5, 0), (1, 0)), ((0, 0), (1, 1))
    rows = curriculum.training_order(curriculum.mix_sources(docs, [fades, comes], keep=["source"])).collect()
    times = [r.time for r in rows]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1 and sum(r.words for r in rows) == 12_000
    share = {s: sum(r.kept.source == s and r.time < 0.25 for r in rows) / sum(r.kept.source == s for r in rows) for s in "01"}
    assert share["0"] == pytest.approx(0.75, abs=0.01) and share["1"] == pytest.approx(0.0625, abs=0.01)


def test_nothing_to_mix(docs, spark):
    assert curriculum.mix_sources(docs.limit(0)).count() == 0
    empty = curriculum.mix_sources(spark.createDataFrame([(1, None, None, "x", 1), (2, " ", "a", "x", 1)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken, r.uses) for r in empty] == [(0, 0.0, 0, [])] * 2
