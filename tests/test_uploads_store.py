"""Upload lines that no parser may stumble over, and tables that lose no write.

The lines are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from cograph.sources import store, uploads


def test_broken_numbers_are_rejected(spark):
    fields = [name for name, _ in uploads.MATCH_FORMAT.fields]
    good = ["True" if f == uploads.MATCH_FORMAT.outcome_field else "1" for f in fields]
    at = fields.index("start_time")
    huge = [*good[:at], "99999999999999", *good[at + 1:]]
    lines = [",".join(good), ",".join(huge), ",".join(huge[:at + 1]), ",".join([good[0], good[1] + "\r", *good[2:]])]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r.line_no: r.reason for r in uploads.classify_lines(frame, uploads.MATCH_FORMAT).collect()}
    assert (found[0], found[1], found[2]) == (None, "bad_number", "short")


def test_no_write_is_lost(spark, tmp_path):
    target = str(tmp_path / "table")
    first = store.write_version(spark.range(5), target)
    with pytest.raises(RuntimeError):
        store.write_table(spark.range(7), first, new=True)
    half = str(tmp_path / "half")
    os.makedirs(half)
    assert spark.read.parquet(store.write_table(spark.range(3), half)).count() == 3


def test_new_file_in_a_partition_changes_the_fingerprint(spark, tmp_path):
    path = str(tmp_path / "parts")
    spark.range(4).selectExpr("id", "id % 2 as part").write.partitionBy("part").parquet(path)
    before = store.input_fingerprint(spark, [path])
    spark.range(1).write.parquet(f"{path}/part=0/more")
    assert store.input_fingerprint(spark, [path]) != before
