"""Communities against the best of ten runs of the sequential Louvain method."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from cograph.operators import pairs, records
from cograph.operators.communities import find_communities
from cograph.plans.pairs import partner_communities
from cograph.sources import tables
from tests.conftest import data_root


def quality(links, community) -> float:
    total = sum(w for *_, w in links)
    inside, degree = defaultdict(float), defaultdict(float)
    for a, b, w in links:
        degree[community[a]] += w
        degree[community[b]] += w
        inside[community[a]] += w * (community[a] == community[b])
    return sum(inside[c] / total - (degree[c] / (2 * total)) ** 2 for c in degree)


def louvain(links, seed: int) -> dict:
    draw, both = random.Random(seed), 2 * sum(w for *_, w in links)
    near: dict = defaultdict(lambda: defaultdict(float))
    for a, b, w in links:
        near[a][b] += w
        near[b][a] += w
    degree = {v: sum(own.values()) for v, own in near.items()}
    top = {v: v for v in near}
    while True:
        part, size, order = {v: v for v in degree}, dict(degree), list(degree)
        draw.shuffle(order)
        moves = -1
        while moves != (moves := max(moves, 0) + _sweep(order, near, degree, part, size, both)):
            pass
        top = {v: part[c] for v, c in top.items()}
        if not moves:
            return top
        merged: dict = defaultdict(lambda: defaultdict(float))
        for v, own in near.items():
            for u, w in own.items():
                if part[v] != part[u]:
                    merged[part[v]][part[u]] += w
        grouped: dict = defaultdict(float)
        for v, d in degree.items():
            grouped[part[v]] += d
        near, degree = merged, dict(grouped)


def _sweep(order, near, degree, part, size, both) -> int:
    moves = 0
    for v in order:
        own, inside = part[v], defaultdict(float)
        for u, w in near[v].items():
            inside[part[u]] += w
        size[own] -= degree[v]
        best = max([own, *inside], key=lambda c: inside.get(c, 0.0) - degree[v] * size[c] / both)
        size[best] += degree[v]
        moves += best != own
        part[v] = best
    return moves


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_quality(spark, folder):
    base_dir = os.path.join(data_root(), folder)
    links = [tuple(r) for r in pairs.pair_counts(records.named_edges(tables.match_players(spark, base_dir)), 3).select("actor_a", "actor_b", "n").collect()]
    rows = partner_communities(spark, base_dir).collect()
    found = {r.account_id: r.community for r in rows}
    assert len(found) == len(rows) and set(found) == {a for link in links for a in link[:2]}
    members = defaultdict(list)
    for account, community in found.items():
        members[community].append(account)
    assert all(min(own) == name for name, own in members.items()) and all(r.size == len(members[r.community]) for r in rows)
    own, best = quality(links, found), max(quality(links, louvain(links, seed)) for seed in range(10))
    print(f"{folder}: {own:.4f}, best of ten {best:.4f}")
    assert own >= 0.9 * best


def test_separate_groups_and_no_links(spark):
    groups = [(a, b, 5) for start in (1, 10, 20) for a in range(start, start + 4) for b in range(a + 1, start + 4)]
    pairs_of = spark.createDataFrame([*groups, (1, 10, 1)], "actor_a long, actor_b long, n long")
    assert {(r.community, r.size) for r in find_communities(pairs_of).collect()} == {(1, 4), (10, 4), (20, 4)}
    assert find_communities(pairs_of.limit(0)).count() == 0
