"""Contacts estimated from daily summaries against exact counts."""

from __future__ import annotations

import os

import pytest

from cograph import session
from cograph.operators.contact_days import contacts_by
from cograph.plans.activity import monthly_contacts_job, write_contact_days
from cograph.sources import tables
from tests.conftest import data_root, duck_for

EXACT = """
WITH latest AS (SELECT match_id, arg_max(start_time, (ingested_at, start_time))::DATE AS day FROM matches GROUP BY 1),
e AS (SELECT DISTINCT match_id, account_id, day FROM match_players JOIN latest USING (match_id) WHERE account_id <> 0)
SELECT a.account_id, {period} AS period, count(DISTINCT a.match_id), count(DISTINCT b.account_id) - 1
FROM e a JOIN e b USING (match_id) WHERE a.day BETWEEN '{start}' AND '{end}' GROUP BY 1, 2"""


def assert_close(found, exact):
    assert len(found) == len(exact) and {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in exact.items()}
    misses = [(abs(found[k][1] - n), n) for k, (_, n) in exact.items()]
    assert all(miss <= max(2, 0.15 * n) for miss, n in misses)
    assert sum(miss <= max(1, 0.05 * n) for miss, n in misses) >= 0.95 * len(misses)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_periods(spark, folder, tmp_path):
    base_dir = os.path.join(data_root(), folder)
    duck = duck_for(base_dir)

    def exact(**parts):
        return {row[:2]: row[2:] for row in duck.execute(EXACT.format(**parts)).fetchall()}

    assert_close({(r.account_id, r.month): (r.matches, r.contacts_est) for r in monthly_contacts_job(spark, base_dir).collect()},
                 exact(period="date_trunc('month', a.day)::DATE", start="0001-01-01", end="9999-12-31"))
    days = write_contact_days(tables.matches(spark, base_dir), tables.match_players(spark, base_dir), str(tmp_path / "days"))
    some = contacts_by(days.where("day between '2025-01-20' and '2025-06-09'")).collect()
    assert_close({(r.account_id, 0): (r.matches, r.contacts_est) for r in some}, exact(period="0", start="2025-01-20", end="2025-06-09"))


def test_tasks_grow_with_the_tables(spark, tmp_path, monkeypatch):
    rows = spark.range(3000).selectExpr("id AS row_no", "id div 6 AS match_id", "id * id % 37 AS account_id", "int(id % 6) AS player_slot")
    rows.write.parquet(str(tmp_path / "match_players.parquet"))
    spark.range(500).selectExpr("id AS match_id", "timestamp'2025-01-01' + make_interval(0, 0, 0, int(id % 90)) AS start_time",
                                "timestamp'2025-06-01' AS ingested_at").write.parquet(str(tmp_path / "matches.parquet"))
    expected = sorted(map(tuple, monthly_contacts_job(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    days = write_contact_days(tables.matches(spark, str(tmp_path)), tables.match_players(spark, str(tmp_path)), str(tmp_path / "days"))
    assert len(days.inputFiles()) > 8  # more than the session's own number of tasks
    assert expected and sorted(map(tuple, monthly_contacts_job(spark, str(tmp_path)).collect())) == expected
