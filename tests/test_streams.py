"""Streaming queries: final results equal the batch SQL, also across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cograph.plans import streams as QT
from cograph.plans.records import CURRENT_MATCHES_SQL
from cograph.sources import tables as T
from cograph.streaming import jobs as J
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (QT.stream_match_file_ingest, QT.STREAM_MATCH_FILE_INGEST_SQL),
    (QT.stream_player_file_ingest, QT.STREAM_PLAYER_FILE_INGEST_SQL),
    (QT.stream_current_matches, QT.STREAM_CURRENT_MATCHES_SQL),
    (QT.stream_long_win_count, QT.STREAM_LONG_WIN_COUNT_SQL),
    (QT.stream_pair_counts, QT.STREAM_PAIR_COUNTS_SQL),
    (QT.stream_match_scores, QT.STREAM_MATCH_SCORES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_sql(spark, small_dir, duck_small, query, sql):
    assert_same(query(spark, small_dir), duck_small, sql)


def _split(spark, base_dir, name, parts, key):
    """Write a table as several files, in an order that separates related rows."""
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    df = T.read_table(spark, base_dir, name)
    chunks = []
    for i in range(parts):
        part = df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i)
        path = os.path.join(landing, f"chunk-{i}")
        part.coalesce(1).write.parquet(path)
        chunks.append(path)
    return landing, chunks


def _deliver(chunks, landing, name, upto):
    for i, path in enumerate(chunks[:upto]):
        target = os.path.join(landing, f"{name}-{i:03d}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.link(os.path.join(path, src), target)


def test_current_matches_survive_restart(spark, small_dir, duck_small):
    _, chunks = _split(spark, small_dir, "matches", 4, "ingested_at")
    landing = tempfile.mkdtemp(prefix="run-in-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    ckpt = os.path.join(out, "_checkpoint")
    _deliver(chunks, landing, "matches", 2)
    J.current_matches_stream(spark, landing, out, ckpt, files_per_trigger=1)
    _deliver(chunks, landing, "matches", 4)
    J.current_matches_stream(spark, landing, out, ckpt, files_per_trigger=1)
    got = J.current_table(spark, out).select("match_id", "duration", "radiant_win", "ingested_at")
    assert_same(got, duck_small,
                f"SELECT match_id, duration, radiant_win, ingested_at FROM ({CURRENT_MATCHES_SQL})")


def test_pair_counts_survive_restart_and_replay(spark, small_dir, duck_small):
    _, chunks = _split(spark, small_dir, "match_players", 3, "row_no")
    landing = tempfile.mkdtemp(prefix="run-in-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    ckpt = os.path.join(out, "_checkpoint")
    _deliver(chunks, landing, "match_players", 1)
    J.pair_counts_stream(spark, landing, out, ckpt, files_per_trigger=1)
    # A second copy of an already delivered file: its records are copies and count once.
    src = os.path.join(landing, "match_players-000.parquet")
    os.link(src, os.path.join(landing, "match_players-copy.parquet"))
    _deliver(chunks, landing, "match_players", 3)
    J.pair_counts_stream(spark, landing, out, ckpt, files_per_trigger=1)
    assert_same(J.pair_count_table(spark, out), duck_small, QT.STREAM_PAIR_COUNTS_SQL)


def test_a_new_checkpoint_over_old_output_loses_nothing(spark, small_dir, duck_small):
    _, chunks = _split(spark, small_dir, "match_players", 3, "row_no")
    landing, out = (tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp") for name in ("in", "out"))
    _deliver(chunks, landing, "match_players", 2)
    J.pair_counts_stream(spark, landing, out, os.path.join(out, "_first"))
    _deliver(chunks, landing, "match_players", 3)
    J.pair_counts_stream(spark, landing, out, os.path.join(out, "_second"))
    assert_same(J.pair_count_table(spark, out), duck_small, QT.STREAM_PAIR_COUNTS_SQL)
