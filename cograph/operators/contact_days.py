"""Whom each account met, summarised by day, for counts over any period.

Distinct contacts can't be added up over days, since an account may be met again.
So each day keeps a sketch of its contacts (HyperLogLog), and sketches of several
days merge into that of the whole period.  A sketch takes a few bytes for each
contact and never more than 4 KB, and its error is about 1.6 percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.operators.activity import match_days
from cograph.operators.records import named_edges
from cograph.session import dealt

SKETCH_BITS = 12


def daily_contacts(matches: DataFrame, match_players: DataFrame, tasks: int | None = None) -> DataFrame:
    """(account_id, day, matches, contacts) for every day on which a named account played.

    ``matches`` is exact.  ``contacts`` is the sketch; it holds the account itself too,
    so that a day on which it met nobody has one.  A match is sketched once, for all its
    accounts.  For large tables, ``tasks`` is how many to deal the rows to.
    """
    edges = named_edges(match_players, tasks)
    sketches = edges.groupBy("match_id").agg(F.hll_sketch_agg("account_id", SKETCH_BITS).alias("contacts"))
    met = edges.join(sketches, "match_id").join(match_days(matches), "match_id").select("account_id", "day", "contacts")
    return (dealt(met, tasks, "account_id").groupBy("account_id", "day")
            .agg(F.count(F.lit(1)).alias("matches"), F.hll_union_agg("contacts").alias("contacts")))


def contacts_by(days: DataFrame, *period: Column | str, tasks: int | None = None) -> DataFrame:
    """Matches and estimated distinct contacts of each account in each ``period``, an
    expression of ``day``; over all given days if none is named."""
    return (dealt(days, tasks, "account_id").groupBy("account_id", *period)
            .agg(F.sum("matches").alias("matches"), (F.hll_sketch_estimate(F.hll_union_agg("contacts")) - 1).alias("contacts_est")))
