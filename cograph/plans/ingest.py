"""Queries and jobs over uploaded CSV files: parse, quarantine, and first answers.

The ingest jobs read the upload lines once and write one table partitioned by
line status: good typed rows and quarantined lines (with their reason) are
its two partitions, so neither output rescans the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import pairs as P
from cograph.sources import store
from cograph.sources import tables as T
from cograph.sources import uploads as U
from cograph.session import work_dir

ANONYMOUS = 0
FOCUS_ACCOUNT = 1


def _sql_value(fmt: U.UploadFormat, i: int, name: str, kind: str) -> str:
    f = f"fs[{i + 1}]"
    empty = f"{f} = ''"
    if name in fmt.none_text_fields:
        empty += f" OR {f} = 'None'"
    if kind == "timestamp":
        value = f"to_timestamp(CAST({f} AS BIGINT))"
    elif kind == "boolean":
        value = f"lower({f}) = 'true'"
    else:
        value = f"CAST({f} AS {kind.upper()})"
    return f"CASE WHEN {empty} THEN NULL ELSE {value} END AS {name}"


def classified_sql(fmt: U.UploadFormat, table: str) -> str:
    """SQL of every non-skipped line with its reason (null when good) and typed fields."""
    names = [n for n, _ in fmt.fields]
    checks = []
    for i, (name, kind) in enumerate(fmt.fields):
        if name == fmt.outcome_field:
            continue
        f = f"fs[{i + 1}]"
        pattern = U.DECIMAL_PATTERN if name in fmt.decimal_fields else U.INT_PATTERN
        ok = f"{f} = '' OR regexp_full_match({f}, '{pattern[1:-2]}')"
        if name in fmt.none_text_fields:
            ok += f" OR {f} = 'None'"
        cast_kind = "BIGINT" if kind == "timestamp" else kind.upper()
        fits = f"{f} = '' OR {f} = 'None' OR try_cast({f} AS {cast_kind}) IS NOT NULL"
        checks.append(f"NOT ({ok}) OR NOT ({fits})")
    for name in fmt.required:
        if name not in (names[0], fmt.outcome_field):
            checks.append(f"fs[{names.index(name) + 1}] = ''")
    reason = (f"CASE WHEN len(fs) < {fmt.width} THEN 'short' "
              f"WHEN fs[1] = '' THEN 'missing_id' "
              f"WHEN {' OR '.join('(' + c + ')' for c in checks)} THEN 'bad_number' ")
    if fmt.outcome_field:
        o = names.index(fmt.outcome_field) + 1
        reason += f"WHEN lower(fs[{o}]) NOT IN ('true', 'false') THEN 'bad_outcome' "
    reason += "END"
    typed = ", ".join(_sql_value(fmt, i, n, k) for i, (n, k) in enumerate(fmt.fields))
    return f"""
WITH l AS (SELECT file_name, line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                       ELSE line END AS clean
           FROM {table}),
f AS (SELECT *, list_transform(string_split(clean, ','), lambda x: trim(x)) AS fs FROM l
      WHERE trim(clean) <> '' AND clean <> '{fmt.header}'),
r AS (SELECT *, {reason} AS reason FROM f)
SELECT file_name, line_no, line, reason,
       CASE WHEN reason IS NULL THEN struct_pack({", ".join(f"{n} := {n}" for n in names)})
       END AS v
FROM (SELECT file_name, line_no, line, reason, {typed} FROM r)
"""


def good_sql(fmt: U.UploadFormat, table: str, columns: list[str] | None = None) -> str:
    cols = columns or [n for n, _ in fmt.fields]
    return (f"SELECT file_name, line_no, {', '.join('v.' + c + ' AS ' + c for c in cols)} "
            f"FROM ({classified_sql(fmt, table)}) WHERE reason IS NULL")


def rejects_sql(fmt: U.UploadFormat, table: str) -> str:
    return (f"SELECT file_name, line_no, line, reason FROM ({classified_sql(fmt, table)}) "
            f"WHERE reason IS NOT NULL")


INGEST_MATCH_FILES_SQL = good_sql(U.MATCH_FORMAT, "match_file_lines")
MATCH_FILE_REJECTS_SQL = rejects_sql(U.MATCH_FORMAT, "match_file_lines")
INGEST_PLAYER_FILES_SQL = good_sql(U.PLAYER_FORMAT, "player_file_lines")
PLAYER_FILE_REJECTS_SQL = rejects_sql(U.PLAYER_FORMAT, "player_file_lines")


def ingest_lines(lines: DataFrame, fmt: U.UploadFormat, target: str) -> tuple[DataFrame, DataFrame]:
    """Parse upload lines into two tables under ``target`` and return them: ``good``
    with typed rows, and ``rejected`` with the text of bad lines and a reason."""
    spark = lines.sparkSession
    classified = U.classify_lines(lines, fmt)
    good = store.write_table(U.good_rows(classified, fmt), f"{target}/good")
    rejected = store.write_table(U.rejected_lines(classified), f"{target}/rejected")
    return spark.read.parquet(good), spark.read.parquet(rejected)


def ingest_table(spark: SparkSession, base_dir: str, table: str, fmt: U.UploadFormat,
            job: str) -> tuple[DataFrame, DataFrame]:
    lines = T.read_table(spark, base_dir, table)
    return ingest_lines(lines, fmt, work_dir(spark, f"uploads/{job}"))


def ingest_match_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good typed rows of the uploaded match files; bad lines quarantined."""
    return ingest_table(spark, base_dir, "match_file_lines", U.MATCH_FORMAT, "match")[0]


def match_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected match file lines with the first reason each fails."""
    return U.parse_match_lines(T.match_file_lines(spark, base_dir))[1]


def ingest_player_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good typed rows of the uploaded player files; bad lines quarantined."""
    return ingest_table(spark, base_dir, "player_file_lines", U.PLAYER_FORMAT, "player")[0]


def player_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected player file lines with the first reason each fails."""
    return U.parse_player_lines(T.player_file_lines(spark, base_dir))[1]


REJECT_REASON_COUNTS_SQL = f"""
WITH c AS (SELECT file_name, reason FROM ({classified_sql(U.MATCH_FORMAT, 'match_file_lines')})
           UNION ALL
           SELECT file_name, reason FROM ({classified_sql(U.PLAYER_FORMAT, 'player_file_lines')}))
SELECT r.file_name, r.reason, r.lines, d.data_lines
FROM (SELECT file_name, reason, count(*) AS lines FROM c WHERE reason IS NOT NULL GROUP BY ALL) r
JOIN (SELECT file_name, count(*) AS data_lines FROM c GROUP BY ALL) d USING (file_name)
"""


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file and reason: rejected lines and the file's data lines."""
    return U.reject_reason_counts(
        U.classify_lines(T.match_file_lines(spark, base_dir), U.MATCH_FORMAT),
        U.classify_lines(T.player_file_lines(spark, base_dir), U.PLAYER_FORMAT))


ORPHAN_UPLOADS_SQL = f"""
SELECT file_name, line_no, match_id, account_id FROM ({INGEST_PLAYER_FILES_SQL}) p
WHERE match_id NOT IN (SELECT match_id FROM matches)
  AND match_id NOT IN (SELECT match_id FROM ({INGEST_MATCH_FILES_SQL}))
"""


def orphan_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded player rows whose match is known neither stored nor uploaded."""
    players = U.parse_player_lines(T.player_file_lines(spark, base_dir))[0]
    uploaded = U.parse_match_lines(T.match_file_lines(spark, base_dir))[0].select("match_id")
    stored = T.matches(spark, base_dir).select("match_id")
    return (players.join(stored, "match_id", "left_anti")
            .join(uploaded, "match_id", "left_anti")
            .select("file_name", "line_no", "match_id", "account_id"))


SCAN_COUNT_JOB_SQL = f"""
SELECT count(*) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({INGEST_MATCH_FILES_SQL}))
WHERE rn = 1 AND duration > 2000 AND radiant_win
"""


def scan_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From uploaded match files to the count of long radiant wins."""
    good, _ = ingest_table(spark, base_dir, "match_file_lines", U.MATCH_FORMAT, "scan_count")
    latest = U.latest_upload_per_key(good, ["match_id"])
    return (latest.filter((F.col("duration") > 2000) & F.col("radiant_win"))
            .agg(F.count(F.lit(1)).alias("n")))


def _upload_edges(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    good, _ = ingest_table(spark, base_dir, "player_file_lines", U.PLAYER_FORMAT, job)
    return good.filter(F.col("account_id").isNotNull()).select("match_id", "account_id")


TEAMMATES_JOB_SQL = f"""
WITH e AS (SELECT match_id, account_id FROM ({INGEST_PLAYER_FILES_SQL}) WHERE account_id IS NOT NULL),
c AS (SELECT DISTINCT account_id FROM e
      WHERE account_id <> 1 AND match_id IN (SELECT match_id FROM e WHERE account_id = 1))
SELECT CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS rank, account_id,
       (SELECT count(*) FROM c) AS total
FROM c ORDER BY account_id LIMIT 10
"""


def teammates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From uploaded player files: ten smallest co-participants of account 1 and their total."""
    partners = P.co_participants(_upload_edges(spark, base_dir, "teammates"), FOCUS_ACCOUNT)
    total = partners.agg(F.count(F.lit(1)).alias("total"))
    first = P.first_by_id(partners, 10)
    # ``total`` is one row: joining it on a constant key attaches it to every row.
    return (first.withColumn("_k", F.lit(1))
            .join(total.withColumn("_k", F.lit(1)), "_k")
            .select("rank", "account_id", F.col("total").cast("bigint")))


def _upload_top_sql(where: str, having: str) -> str:
    return f"""
WITH e AS (SELECT match_id, account_id FROM ({INGEST_PLAYER_FILES_SQL})
           WHERE account_id IS NOT NULL {where}),
c AS (SELECT a.account_id AS actor_a, b.account_id AS actor_b, count(*) AS n
      FROM e a JOIN e b ON a.match_id = b.match_id AND a.account_id < b.account_id
      GROUP BY 1, 2 {having})
SELECT CAST(row_number() OVER (ORDER BY n DESC, actor_a, actor_b) AS INTEGER) AS rank,
       actor_a, actor_b, n
FROM c ORDER BY n DESC, actor_a, actor_b LIMIT 5
"""


COMMON_TEAMMATES_JOB_SQL = _upload_top_sql("", "HAVING count(*) >= 3")
REAL_PARTNERS_JOB_SQL = _upload_top_sql("AND account_id <> 0", "")


def common_teammates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From uploaded player files: five pairs met most often, among pairs met 3+ times."""
    edges = _upload_edges(spark, base_dir, "common_teammates")
    return P.top_pairs(P.pair_counts(edges, min_count=3), 5)


def real_partners_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From uploaded player files: five pairs of named accounts met most often."""
    edges = P.without_anonymous(_upload_edges(spark, base_dir, "real_partners"))
    return P.top_pairs(P.pair_counts(edges), 5)
