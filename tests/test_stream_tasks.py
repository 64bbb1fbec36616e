"""Streamed pair counts of large batches are dealt to more tasks, with the same result."""

from __future__ import annotations

from cograph import session
from cograph.streaming import jobs as J


def test_tasks_grow_with_the_batch(spark, tmp_path, monkeypatch):
    rows = spark.range(3000).selectExpr("id AS row_no", "id div 6 AS match_id", "id * id % 37 AS account_id", "int(id % 6) AS player_slot")
    rows.repartition(1).write.parquet(str(tmp_path / "match_players.parquet"))
    found = []
    for name, rows_a_task in (("few", 150_000), ("many", 100)):
        monkeypatch.setattr(session, "ROWS_A_TASK", rows_a_task)
        out = str(tmp_path / name)
        J.pair_counts_stream(spark, str(tmp_path), out, f"{out}-checkpoint")
        found.append(sorted(map(tuple, J.pair_count_table(spark, out).collect())))
    assert found[0] and found[0] == found[1]
    files = {name: len(list((tmp_path / name / "pairs").rglob("part-*.parquet"))) for name in ("few", "many")}
    assert files["few"] <= 8 < files["many"]
