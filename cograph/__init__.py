"""Co-participation analytics on Spark.

Actors (player accounts) take part in events (matches).  The library turns
raw match and player records into typed tables, mines the pairs of accounts
that keep meeting, answers depth-bounded path questions between accounts,
clusters accounts by damage, trains an outcome model and scores matches from
weighted averages of their players.  Every operator takes and returns
DataFrames; the work runs as Spark jobs (joins, aggregations, windows, MLlib,
Structured Streaming).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
