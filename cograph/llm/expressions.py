"""Column expressions over texts that the SQL functions lack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab to carriage return, and the blank: what separates words.
SPACE_CHARS = "\t\n\x0b\x0c\r "
SPACE_PATTERN = r"[\x09-\x0D\x20]+"
WORD_PATTERN = r"[^\x09-\x0D\x20]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def space_words(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    bare = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.coalesce(F.split(bare, SPACE_PATTERN), F.array().cast("array<string>")))


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (in
    characters, end exclusive) and ``found``.  The pattern may not match nothing."""
    kind = "array<struct<start: bigint, end: bigint, found: string>>"
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(kind).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["found"])
        return F.when(part["found"].isNull(), done).otherwise(F.struct(
            end.alias("at"),
            F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), part["found"].alias("found")))).alias("spans")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.coalesce(F.size(f) <= 0, F.lit(True)), F.array().cast(kind)).otherwise(
        F.aggregate(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), f.alias("found")), start, step)["spans"]))
