"""Tables that jobs leave behind for later jobs."""

from __future__ import annotations

from cograph.plans import ingest, records
from cograph.sources import store, tables
from cograph.sources import uploads as U
from tests.compare import assert_same


def test_profiles_replace_older_ones(spark, small_dir, duck_small, tmp_path):
    target = f"{tmp_path}/profiles"
    store.write_version(spark.createDataFrame([(1,)], "account_id long"), target)
    records.latest_profiles(spark, small_dir, target)
    assert_same(store.read_latest(spark, target), duck_small, records.LATEST_PROFILES_SQL)


def test_good_and_rejected_lines_are_tables_of_their_own(spark, small_dir, duck_small, tmp_path):
    ingest.ingest_lines(tables.match_file_lines(spark, small_dir), U.MATCH_FORMAT, f"{tmp_path}/lines")
    assert_same(spark.read.parquet(f"{tmp_path}/lines/good"), duck_small, ingest.INGEST_MATCH_FILES_SQL)
    assert_same(spark.read.parquet(f"{tmp_path}/lines/rejected"), duck_small, ingest.MATCH_FILE_REJECTS_SQL)
