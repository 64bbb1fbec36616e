"""Pairs of large tables are dealt to more tasks, with the same result."""

from __future__ import annotations

import re

import pytest

from cograph import session
from cograph.plans import pairs as QP


@pytest.mark.parametrize("query", [QP.pair_counts_distinct_edges, QP.contact_counts, QP.best_partner_per_account,
                                   QP.recurring_pairs_min3_top5, QP.top_partners_no_anonymous])
def test_tasks_grow_with_the_table(spark, tmp_path, monkeypatch, capsys, query):
    rows = spark.range(3000).selectExpr("id AS row_no", "id div 6 AS match_id", "id * id % 37 AS account_id", "int(id % 6) AS player_slot")
    rows.unionAll(rows.limit(50)).write.parquet(str(tmp_path / "match_players.parquet"))
    expected = sorted(map(tuple, query(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(session, "ROWS_A_TASK", 100, raising=False)
    many = query(spark, str(tmp_path))
    many.explain()
    assert re.search(r"hashpartitioning\(actor_a#\d+L, actor_b#\d+L, 31\)", capsys.readouterr().out)
    assert expected and sorted(map(tuple, many.collect())) == expected
