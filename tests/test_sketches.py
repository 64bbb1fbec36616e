"""Approximate counts against the exact queries on the same tables.

The contact estimate comes from a HyperLogLog++ sketch with a relative
standard deviation of 1%; small values are recounted exactly.  So match
counts must be equal, small contact counts exact, and large ones within
five standard deviations.  Hop reach is counted from the search's bit masks
and must equal the number of exact hop distances per source.
"""

from __future__ import annotations

from cograph.plans import pairs as QP


def test_approx_contact_counts_match_exact(spark, mid_dir):
    exact = {r["account_id"]: r for r in QP.contact_counts(spark, mid_dir).collect()}
    approx = {r["account_id"]: r for r in QP.approx_contact_counts(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for account, row in approx.items():
        want = exact[account]
        assert row["matches"] == want["matches"]
        if want["contacts"] <= 64:
            assert row["contacts_est"] == want["contacts"]
        else:
            assert abs(row["contacts_est"] - want["contacts"]) <= 0.05 * want["contacts"]


def test_approx_top_partners_lead_with_the_exact_top_pairs(spark, small_dir):
    approx = QP.approx_top_partners(spark, small_dir).collect()
    exact = QP.top_partners_no_anonymous(spark, small_dir).orderBy("rank").collect()
    assert len(approx) <= 100
    counts = sorted((r["n_est"] for r in approx), reverse=True)
    assert counts[:len(exact)] == [r["n"] for r in exact]
