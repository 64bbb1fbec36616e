"""Paths between accounts against a plain search, with few and with many links to follow."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

from cograph.operators.routes import answer_routes, shortest_ways
from cograph.session import shared_dir


def plain_path(rows, source, target):
    """Ids from source to target: each step back takes the smallest match, then account."""
    members, played = defaultdict(set), defaultdict(set)
    for match, account in rows:
        members[match].add(account)
        played[account].add(match)
    hops, level = {source: 0}, [source]
    while level:
        level = sorted({b for a in level for m in played[a] for b in members[m]} - hops.keys())
        hops |= dict.fromkeys(level, 1 + max(hops.values()))
    if target not in hops or not played[source]:
        return None
    path = [target]
    while path[-1] != source:
        at = path[-1]
        path += min((m, a) for m in played[at] for a in members[m] if hops[a] == hops[at] - 1)
    return path[::-1]


def test_paths(spark):
    rng = random.Random(5)
    rows = {(m, a) for m in range(90) for a in rng.sample(range(1, 120), rng.choice((1, 2, 2, 3)))}
    # Two accounts with ten contacts each; a single link joins the contacts.
    rows |= {(200 + i, a) for i in range(10) for a in (201, 210 + i)} | {(300 + i, a) for i in range(10) for a in (301, 310 + i)} | {(400, 213), (400, 317)}
    edges = spark.createDataFrame(sorted(rows), "match_id long, account_id long")
    asked = [(rng.randrange(1, 125), rng.randrange(1, 125), rng.randrange(0, 9)) for _ in range(150)] + [(201, 301, 3), (201, 301, 2), (301, 215, 4), (None, 1, 3)]
    requests = spark.createDataFrame([(i, *q) for i, q in enumerate(asked)], "request_id long, src_account long, dst_account long, max_depth int")
    answers = {r.request_id: r for r in answer_routes(edges, requests).collect()}
    assert len(answers) == len(asked)
    for i, (source, target, depth) in enumerate(asked):
        path = [source] if source == target else source and plain_path(rows, source, target)
        path = path if path and len(path) <= 2 * depth + 1 or source == target else None
        got = answers[i]
        assert (got.found, got.hops, got.path and [n.id for n in got.path]) == (path is not None, path and len(path) // 2, path), asked[i]


def rows_kept(spark, table="route_side"):
    """Rows that searches have stored so far in a table, by default for the sides of their questions."""
    kept = Path(shared_dir(spark).removeprefix("file:")) / table
    return sum(spark.read.parquet(str(p)).count() for p in kept.iterdir()) if kept.exists() else 0


def test_a_search_stays_near_its_questions(spark):
    # 300 accounts that all played with one other: whoever passes through it reaches all.
    edges = spark.createDataFrame([(m, a) for m in range(1, 301) for a in (1000, m)], "match_id long, account_id long")
    requests = spark.createDataFrame([(a, a, a + 1, 3) for a in range(1, 300)], "request_id long, src_account long, dst_account long, max_depth int")
    before = rows_kept(spark)
    answers = answer_routes(edges, requests).collect()
    assert {(r.request_id, r.hops, tuple(n.id for n in r.path)) for r in answers} == {(a, 2, (a, a, 1000, a + 1, a + 1)) for a in range(1, 300)}
    assert rows_kept(spark) - before == 2 * len(answers)


def test_distances_alone(spark):
    edges = spark.createDataFrame([(m, a) for m in range(1, 9) for a in (m, m + 1)], "match_id long, account_id long")
    requests = spark.createDataFrame([(1, 1, 9, 8), (2, 1, 9, 7), (3, 4, 4, 0), (4, None, None, 2), (5, 9, 6, 5)],
                                     "request_id long, src_account long, dst_account long, max_depth int")
    answers = answer_routes(edges, requests, with_paths=False)
    assert answers.columns == ["request_id", "src_account", "dst_account", "found", "hops"]
    assert {(r.request_id, r.found, r.hops) for r in answers.collect()} == {(1, True, 8), (2, False, None), (3, True, 0), (4, False, None), (5, True, 3)}


def test_links_are_followed_from_both_sides_at_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Two stars of ten; each question asks from a centre to a leaf of the other star, or back.
    pairs = [(c, c + i) for c in (100, 200) for i in range(1, 11)] + [(101, 201)]
    links = spark.createDataFrame([(a, b, m) for m, pair in enumerate(pairs) for a, b in (pair, pair[::-1])], "account long, contact long, match_id long")
    questions = spark.createDataFrame([(100, 205, 2), (205, 100, 2)], "source long, target long, max_depth int")
    assert shortest_ways(links.mapInArrow(counted, links.schema), questions).count() == 0
    # Once to count them, and for each hop at most once to look up pairs, once to follow and once to grow.
    assert read.value <= (1 + 2 + 1 + 2) * 2 * len(pairs), read.value / 2 / len(pairs)


def test_only_links_of_accounts_on_the_way_are_used(spark):
    # 300 accounts that all played with one other.  Each of 1 to 3 hops looks at one end
    # of the question, and each but the last grows one.
    edges = spark.createDataFrame([(m, a) for m in range(1, 301) for a in (1000, m)] + [(400, 300), (400, 301)], "match_id long, account_id long")
    requests = spark.createDataFrame([(1, 1, 301, 3)], "request_id long, src_account long, dst_account long, max_depth int")
    before = rows_kept(spark, "route_accounts")
    assert [n.id for n in answer_routes(edges, requests).first().path] == [1, 1, 1000, 300, 300, 400, 301]
    assert 0 < rows_kept(spark, "route_accounts") - before <= 5
