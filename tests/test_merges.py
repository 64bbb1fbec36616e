"""Upserts of uploads: equal to their SQL, and applying them twice changes nothing."""

from __future__ import annotations

import pytest

from cograph.plans import merges as QM
from tests.compare import assert_same

CASES = [
    (QM.merge_match_uploads, QM.MERGE_MATCH_UPLOADS_SQL),
    (QM.merge_player_uploads, QM.MERGE_PLAYER_UPLOADS_SQL),
    (QM.merge_profile_updates, QM.MERGE_PROFILE_UPDATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_merge_matches_sql_and_is_idempotent(spark, mid_dir, duck_mid, query, sql):
    first = query(spark, mid_dir)
    assert_same(first, duck_mid, sql)
    again = query(spark, mid_dir)
    assert_same(again, duck_mid, sql)
