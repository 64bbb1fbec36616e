"""Damage features are derived from the player table once and then read from their stored copy."""

from __future__ import annotations

import pytest

from cograph.plans import learning as QL


@pytest.mark.parametrize("query", [QL.cluster_summary, QL.cluster_scatter_sample, QL.damage_clustering_job])
def test_results_read_stored_features(spark, small_dir, query):
    read = query(spark, small_dir).inputFiles()
    assert read and not any("match_players" in name for name in read)
