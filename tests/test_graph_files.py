"""The graph load from CSV files that the test writes; all lines are made up."""

from __future__ import annotations

from cograph.plans import graph_files
from cograph.sources import store
from cograph.sources import uploads as U


def _player(match, account, gold, slot=0):
    values = {"match_id": match, "account_id": account, "player_slot": slot, "gold_per_min": gold, "stuns": "None"}
    return ",".join(str(values.get(name, 1)) for name, _ in U.PLAYER_FORMAT.fields)


def _match(match, outcome="True"):
    values = {"match_id": match, "radiant_win": outcome}
    return ",".join(str(values.get(name, 1)) for name, _ in U.MATCH_FORMAT.fields)


def test_load_once_from_files(spark, tmp_path, monkeypatch):
    for kind in ("matches", "players"):
        (tmp_path / kind).mkdir()
    (tmp_path / "matches/a.csv").write_bytes("\r\n".join([U.MATCH_FORMAT.header, _match(1), _match(2), "cut,short", _match(1, "False"), ""]).encode())
    (tmp_path / "players/a.csv").write_text("\n".join([U.PLAYER_FORMAT.header, _player(1, 7, 100), _player(1, 7, 200), _player(2, 8, 300), _player(3, 9, 1), _player(1, "", 1)]) + "\n")
    (tmp_path / "players/b.csv").write_text("\n".join([_player(2, 7, ""), "", _player("x", 7, 5)]) + "\n")
    paths = [str(tmp_path / kind) for kind in ("matches", "players")]
    found = graph_files.load_graph_from_files(spark, *paths, f"{tmp_path}/graph")
    assert sorted((r.account_id, r.edges, r.gold_per_min) for r in found.collect()) == [(7, 3, None), (8, 1, 300.0)]
    rejected = spark.read.parquet(f"{tmp_path}/graph/rejected")
    assert sorted((r.file_name[-5:], r.line_no, r.reason) for r in rejected.collect()) == [("a.csv", 4, "short"), ("b.csv", 3, "bad_number")]
    assert {r.match_id: r.radiant_win for r in spark.read.parquet(f"{tmp_path}/graph/matches").collect()} == {1: False, 2: True}

    monkeypatch.setattr(store, "write_table", None)
    again = graph_files.load_graph_from_files(spark, *paths, f"{tmp_path}/graph")
    assert sorted(again.collect()) == sorted(found.collect())


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    lines = [f"{i}," + "x" * (i % 90) + "\r" * (i % 3 == 0) for i in range(5000)]
    (tmp_path / "one.csv").write_bytes(("\n".join(lines) + "\n").encode())
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "20000")
        found = U.read_upload_lines(spark, str(tmp_path / "one.csv"))
        assert found.rdd.getNumPartitions() > 1
        assert [r.line for r in sorted(found.collect(), key=lambda r: r.line_no)] == lines
        assert sorted(r.line_no for r in found.collect()) == list(range(1, 5001))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
