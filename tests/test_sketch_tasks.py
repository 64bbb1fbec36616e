"""Contact sketches of large tables: one for each account, with the same estimates."""

from __future__ import annotations

import re

from cograph.operators import pairs as P


def test_each_account_is_sketched_in_one_task(spark, monkeypatch, capsys):
    # Account 0 is in every match; the others meet from few to many accounts.
    rows = spark.range(4000).selectExpr("id div 5 AS match_id", "if(id % 5 = 0, 0, id * id % (1 + id % 397)) AS account_id")
    expected = sorted(map(tuple, P.approx_contact_counts(rows).collect()))
    monkeypatch.setattr(P, "BUSY_MATCHES", 50, raising=False)
    many = P.approx_contact_counts(rows, tasks=31)
    many.explain()
    assert re.search(r"hashpartitioning\(account_id#\d+L, 31\)", capsys.readouterr().out)
    assert max(r[2] for r in expected) > 64 and sorted(map(tuple, many.collect())) == expected
