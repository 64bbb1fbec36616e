"""Upload parsing queries against their SQL statements."""

from __future__ import annotations

import pytest

from cograph.plans import ingest as QI
from tests.compare import assert_same

CASES = [
    (QI.ingest_match_files, QI.INGEST_MATCH_FILES_SQL),
    (QI.match_file_rejects, QI.MATCH_FILE_REJECTS_SQL),
    (QI.ingest_player_files, QI.INGEST_PLAYER_FILES_SQL),
    (QI.player_file_rejects, QI.PLAYER_FILE_REJECTS_SQL),
    (QI.reject_reason_counts, QI.REJECT_REASON_COUNTS_SQL),
    (QI.orphan_uploads, QI.ORPHAN_UPLOADS_SQL),
    (QI.scan_count_job, QI.SCAN_COUNT_JOB_SQL),
    (QI.teammates_job, QI.TEAMMATES_JOB_SQL),
    (QI.common_teammates_job, QI.COMMON_TEAMMATES_JOB_SQL),
    (QI.real_partners_job, QI.REAL_PARTNERS_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_mid(spark, mid_dir, duck_mid, query, sql):
    assert_same(query(spark, mid_dir), duck_mid, sql)
