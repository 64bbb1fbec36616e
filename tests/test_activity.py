"""Activity, win rates and hops between two accounts on rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from cograph.operators.paths import hops_between

MATCHES = [  # match_id, start_time, radiant_win, ingested_at
    (1, datetime(2025, 1, 1, 23, 59), "True", datetime(2025, 1, 2)),
    (1, datetime(2025, 1, 2, 0, 1), " false ", datetime(2025, 1, 3)),  # the later version counts
    (2, datetime(2025, 1, 2, 12), "true", datetime(2025, 1, 3)),
    (2, datetime(2025, 1, 2, 12), "true", datetime(2025, 1, 3)),
    (3, datetime(2025, 1, 5), "yes", datetime(2025, 1, 6)),  # unreadable outcome, no players
]
PLAYERS = [  # match_id, account_id, hero_id, player_slot, row_no
    (1, 10, 7, 0, 1), (1, 10, 7, 0, 1), (1, 11, 7, 128, 2), (1, 0, 7, 1, 3), (1, None, 8, 2, 4),
    (2, 10, 7, 127, 5), (2, 12, 9, 130, 6), (99, 13, 9, 0, 7),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(MATCHES, "match_id long, start_time timestamp, radiant_win string, ingested_at timestamp"),
            spark.createDataFrame(PLAYERS, "match_id long, account_id long, hero_id int, player_slot int, row_no long"))


def test_hops_between(spark):
    # A chain of accounts 1 to 5, one match for each link, and 8 with 9 apart.
    links = [(m, a) for m, pair in enumerate([(1, 2), (2, 3), (3, 4), (4, 5), (8, 9)]) for a in pair]
    edges = spark.createDataFrame(links, "match_id long, account_id long")
    asked = {(1, 1): 0, (1, 2): 1, (4, 1): 3, (1, 4): 3, (1, 5): None, (1, 9): None, (1, 77): None, (77, 77): 0}
    assert {pair: hops_between(edges, *pair, 3) for pair in asked} == asked
