"""Uploaded match and player CSV files: lines in, typed rows and rejects out.

An upload is a CSV file read line by line as ``(file_name, line_no, line)``.
Parsing is a column expression over the split line, so it runs inside
whole-stage code generation with no Python per row; a bad line is
classified with the first check it fails and never stops the load.

Line rules: one trailing carriage return is dropped; blank lines and lines
equal to the header are skipped; fields are split on commas and trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Epoch seconds of the years 1 to 9999, the range of a timestamp.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


@dataclass(frozen=True)
class UploadFormat:
    """Field names and types of one upload format, in file order."""

    name: str
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    decimal_fields: tuple[str, ...] = ()
    none_text_fields: tuple[str, ...] = ()
    outcome_field: str | None = None

    @property
    def header(self) -> str:
        return ",".join(f for f, _ in self.fields)

    @property
    def width(self) -> int:
        return len(self.fields)


# Match files: the 13 match columns in file order; start_time in epoch seconds.
MATCH_FORMAT = UploadFormat(
    name="match",
    fields=(("match_id", "bigint"), ("start_time", "timestamp"), ("duration", "int"),
            ("tower_status_radiant", "int"), ("tower_status_dire", "int"),
            ("barracks_status_dire", "int"), ("barracks_status_radiant", "int"),
            ("first_blood_time", "int"), ("game_mode", "int"), ("radiant_win", "boolean"),
            ("negative_votes", "int"), ("positive_votes", "int"), ("cluster", "int")),
    required=("match_id", "start_time", "radiant_win"),
    outcome_field="radiant_win",
)

# Player files: the 18 player columns in file order.
PLAYER_FORMAT = UploadFormat(
    name="player",
    fields=(("match_id", "bigint"), ("account_id", "bigint"), ("hero_id", "int"),
            ("player_slot", "int"), ("gold", "int"), ("gold_spent", "int"),
            ("gold_per_min", "double"), ("xp_per_min", "double"), ("kills", "int"),
            ("deaths", "int"), ("assists", "int"), ("denies", "int"), ("last_hits", "int"),
            ("stuns", "double"), ("hero_damage", "double"), ("hero_healing", "double"),
            ("tower_damage", "double"), ("level", "int")),
    required=("match_id",),
    decimal_fields=("gold_per_min", "xp_per_min", "stuns", "hero_damage", "hero_healing",
                    "tower_damage"),
    none_text_fields=("stuns",),
)


def _clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(line)


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _number_ok(fmt: UploadFormat, name: str, value: Column) -> Column:
    """Empty, or a number of the field's type (and, for some fields, 'None')."""
    pattern = DECIMAL_PATTERN if name in fmt.decimal_fields else INT_PATTERN
    ok = (value == "") | value.rlike(pattern)
    if name in fmt.none_text_fields:
        ok = ok | (value == "None")
    return ok


def _typed(fmt: UploadFormat, name: str, kind: str, value: Column) -> Column:
    """Typed value of a checked field; empty (and 'None' text) become null."""
    empty = (value == "")
    if name in fmt.none_text_fields:
        empty = empty | (value == "None")
    if kind == "timestamp":
        seconds = value.try_cast("bigint")
        typed = F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))
    elif kind == "boolean":
        low = F.lower(value)
        typed = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    else:
        typed = value.try_cast(kind)
    return F.when(empty, F.lit(None).cast(kind)).otherwise(typed).alias(name)


def classify_lines(lines: DataFrame, fmt: UploadFormat) -> DataFrame:
    """Every line with ``status`` ('skip', 'good', 'rejected'), ``reason`` and typed fields.

    Checks in order: 'short', 'missing_id', 'bad_number', then (match files)
    'bad_outcome'.  A number too large for its column counts as bad.
    """
    clean = lines.select("file_name", "line_no", "line",
                         _clean_line(F.col("line")).alias("clean"))
    split = clean.withColumn(
        "fields", F.transform(F.split(F.col("clean"), ",", -1), lambda x: F.trim(x)))
    names = [f for f, _ in fmt.fields]
    values = {name: _field(i) for i, name in enumerate(names)}
    blank = F.trim(F.col("clean")) == ""
    header = F.col("clean") == F.lit(fmt.header)
    numeric = [n for n, k in fmt.fields if n != fmt.outcome_field]
    bad_number = F.lit(False)
    for name in numeric:
        kind = dict(fmt.fields)[name]
        value = values[name]
        ok = _number_ok(fmt, name, value)
        cast_kind = "bigint" if kind == "timestamp" else kind
        fits = (value == "") | (value == "None") | value.try_cast(cast_kind).isNotNull()
        if kind == "timestamp":
            fits = fits & F.coalesce(value.try_cast("bigint").between(FIRST_SECOND, LAST_SECOND), F.lit(True))
        bad_number = bad_number | ~ok | ~fits
    for name in fmt.required:
        if name not in (names[0], fmt.outcome_field):
            bad_number = bad_number | (values[name] == "")
    reason = (F.when(F.size("fields") < fmt.width, F.lit("short"))
              .when(values[names[0]] == "", F.lit("missing_id"))
              .when(bad_number, F.lit("bad_number")))
    if fmt.outcome_field:
        low = F.lower(values[fmt.outcome_field])
        reason = reason.when(~low.isin("true", "false"), F.lit("bad_outcome"))
    status = (F.when(blank | header, F.lit("skip"))
              .when(reason.isNull(), F.lit("good"))
              .otherwise(F.lit("rejected")))
    return split.select(
        "file_name", "line_no", "line",
        status.alias("status"),
        F.when(~(blank | header), reason).alias("reason"),
        *[_typed(fmt, n, k, values[n]) for n, k in fmt.fields])


def good_rows(classified: DataFrame, fmt: UploadFormat) -> DataFrame:
    """Typed rows of the good lines, keyed by (file_name, line_no)."""
    return (classified.filter(F.col("status") == "good")
            .select("file_name", "line_no", *[f for f, _ in fmt.fields]))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: raw text and first failing reason of each rejected line."""
    return (classified.filter(F.col("status") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def parse_match_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed match rows, rejected lines) of uploaded match files."""
    c = classify_lines(lines, MATCH_FORMAT)
    return good_rows(c, MATCH_FORMAT), rejected_lines(c)


def parse_player_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed player rows, rejected lines) of uploaded player files."""
    c = classify_lines(lines, PLAYER_FORMAT)
    return good_rows(c, PLAYER_FORMAT), rejected_lines(c)


def reject_reason_counts(*classified: DataFrame) -> DataFrame:
    """Per (file, reason): rejected lines and the file's data lines (non-blank, non-header)."""
    rows = None
    for c in classified:
        part = c.filter(F.col("status") != "skip").select("file_name", "reason")
        rows = part if rows is None else rows.unionByName(part)
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    per_reason = (rows.filter(F.col("reason").isNotNull())
                  .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines")))
    return per_reason.join(per_file, "file_name").select(
        "file_name", "reason", "lines", "data_lines")


def latest_upload_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the upload row with the greatest (file_name, line_no)."""
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("file_name", "line_no", *[
        c for c in others if c not in ("file_name", "line_no")])).alias("u"))
    return latest.select(*keys, *[F.col(f"u.{c}").alias(c) for c in others])


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files as (file_name, line_no, line) with 1-based line numbers.

    Lines keep their file order inside each file block; a block's first line
    number is the count of lines in the earlier blocks of its file, found
    from a small per-block table, so no file is ever read by one task whole.
    """
    # Only a newline ends a line; a carriage return before it belongs to the line.
    raw = (spark.read.text(path, lineSep="\n")
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("pos"),
                   F.col("value").alias("line")))
    blocks = (raw.groupBy("file_name", "block_start")
              .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("file_name").orderBy("block_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return (raw.join(blocks.select("file_name", "block_start", "first_pos", "offset"),
                     ["file_name", "block_start"])
            .select("file_name",
                    (F.col("offset") + F.col("pos") - F.col("first_pos") + 1)
                    .cast("int").alias("line_no"),
                    "line"))
