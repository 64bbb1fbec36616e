"""Record and pair queries against their SQL statements on the small tables."""

from __future__ import annotations

import pytest

from cograph.plans import activity as QA
from cograph.plans import pairs as QP
from cograph.plans import records as QR
from tests.compare import assert_same

CASES = [
    (QR.current_matches, QR.CURRENT_MATCHES_SQL),
    (QR.match_key_violations, QR.MATCH_KEY_VIOLATIONS_SQL),
    (QR.player_slot_violations, QR.PLAYER_SLOT_VIOLATIONS_SQL),
    (QR.drop_orphan_participations, QR.DROP_ORPHAN_PARTICIPATIONS_SQL),
    (QR.latest_profiles, QR.LATEST_PROFILES_SQL),
    (QR.participation_edges, QR.PARTICIPATION_EDGES_SQL),
    (QR.distinct_named_edges, QR.DISTINCT_NAMED_EDGES_SQL),
    (QR.filtered_match_count, QR.FILTERED_MATCH_COUNT_SQL),
    (QR.outcome_text_audit, QR.OUTCOME_TEXT_AUDIT_SQL),
    (QR.load_graph_tables, QR.LOAD_GRAPH_TABLES_SQL),
    (QA.account_activity_by_day, QA.ACCOUNT_ACTIVITY_BY_DAY_SQL),
    (QA.hero_win_rates, QA.HERO_WIN_RATES_SQL),
    (QP.co_participants, QP.CO_PARTICIPANTS_SQL),
    (QP.co_participants_first10, QP.CO_PARTICIPANTS_FIRST10_SQL),
    (QP.shared_contacts, QP.SHARED_CONTACTS_SQL),
    (QP.co_pairs, QP.CO_PAIRS_SQL),
    (QP.recurring_pairs_min3_top5, QP.RECURRING_PAIRS_MIN3_TOP5_SQL),
    (QP.top_partners_no_anonymous, QP.TOP_PARTNERS_NO_ANONYMOUS_SQL),
    (QP.pair_counts_distinct_edges, QP.PAIR_COUNTS_DISTINCT_EDGES_SQL),
    (QP.contact_counts, QP.CONTACT_COUNTS_SQL),
    (QP.best_partner_per_account, QP.BEST_PARTNER_PER_ACCOUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_dir, duck_small, query, sql):
    assert_same(query(spark, small_dir), duck_small, sql)
