"""The conversation trie against one built from whole lists.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cograph.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, key string, n int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].split()) if node else 0
    ends = {node: ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node)))) for node, inside in members.items()}
    return sorted((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, inside in members.items())


@pytest.mark.parametrize("bits", [0, 2, 10])
def test_trie_of_many_shards(spark, monkeypatch, bits):
    monkeypatch.setattr(P, "SHARD_BITS", bits)
    draw = random.Random(bits)
    turns = [("user", "a b"), ("user", "a"), ("", "b c d"), ("bot", ""), ("b", "ot x")]
    conversations = {c: [turns[min(draw.randrange(9), 4)] for _ in range(draw.randrange(6))] for c in range(-20, 150)}
    conversations |= {c: [turns[0]] * 3 for c in range(200, 260)} | {500: [turns[1]] * 300}
    rows = [(c, i or None, role or None, text or None, "k", 1) for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    draw.shuffle(rows)
    empty = spark.createDataFrame([(c,) for c, own in conversations.items() if not own], "conv_id long")
    found = P.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "k", 1)], SCHEMA), empty)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2] + r[3:]) == sorted(brute_force(conversations), key=lambda r: r[:2] + r[3:])


def test_repeated_turns_and_no_turns(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a b", "k", 1)] * 2 + [(2, 0, "user", "a b", "k", 1)], SCHEMA)
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in P.prefix_trie(twice).collect()) == [(0, 2, 2), (1, 2, 2), (2, 1, 0)]
    assert P.prefix_trie(twice.limit(0)).count() == 0
