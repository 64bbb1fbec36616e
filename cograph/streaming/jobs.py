"""Structured Streaming jobs: continuous upload parsing, current matches, pair counts, scores.

Sources are folders where new Parquet files of a table arrive
(``readStream`` with a file-name glob).  Every job processes micro-batches
with ``foreachBatch`` and writes each batch's output to a folder named by
its batch id, committed atomically and skipped when already committed.  A
restart resumes from the stream checkpoint; a batch replayed after a stop
finds its output already committed (or rewrites it whole), so nothing is
lost or doubled.  Results are read by reducing all committed batches with
ordinary aggregations (map-side partial first), so late or corrected
records apply however late they come, and no Spark state grows per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cograph.operators import pairs as P
from cograph.operators import records as R
from cograph.operators import scoring as S
from cograph.session import dealt, tasks_for
from cograph.sources import store
from cograph.sources import tables as T
from cograph.sources import uploads as U

BATCH_PREFIX = "batch_id="


def table_stream(spark: SparkSession, landing_dir: str, name: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of ``name`` arriving in ``landing_dir``: single Parquet
    files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{name}*.parquet")


def _batch_path(out_dir: str, part: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{part}/{BATCH_PREFIX}{batch_id:010d}"


def _first_number(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> int:
    """Number of a checkpoint's first batch in ``out_dir``, fixed when it begins.

    Spark counts the batches of every new checkpoint from 0.  Those of an earlier
    one may lie in the same folder, so the new ones are numbered after them.
    """
    path = f"{checkpoint_dir.rstrip('/')}/first_number"
    if not store.exists(spark, path):
        fs, batches = store._fs(spark, f"{out_dir.rstrip('/')}/*/{BATCH_PREFIX}*")
        numbers = [int(s.getPath().getName().removeprefix(BATCH_PREFIX).partition(".")[0]) for s in fs.globStatus(batches) or []]
        first = max(numbers, default=-1) + 1
        store.write_table(spark.range(first, first + 1), path)
    return spark.read.parquet(path).first()[0]


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], out_dir: str, checkpoint_dir: str,
        available_now: bool = True):
    """Run ``handle`` on every micro-batch; with ``available_now`` process all input and stop.
    It gets the number under which ``out_dir`` keeps the batch, the same when it is replayed."""
    first = _first_number(stream.sparkSession, out_dir, checkpoint_dir)
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: handle(batch, first + batch_id))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def committed(spark: SparkSession, out_dir: str, part: str,
              schema: StructType | None = None) -> DataFrame | None:
    """All committed batch outputs of ``part`` (``batch_id`` column added), or None."""
    path = f"{out_dir.rstrip('/')}/{part}"
    fs_path = store._fs(spark, path)
    fs, p = fs_path
    if not fs.exists(p):
        return None
    batches = [s.getPath().toString() for s in fs.listStatus(p)
               if s.getPath().getName().startswith(BATCH_PREFIX)
               and fs.exists(s.getPath().suffix("/_SUCCESS"))]
    if not batches:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*batches)


# --- upload lines -------------------------------------------------------------

def ingest_lines_stream(spark: SparkSession, landing_dir: str, table: str,
                        fmt: U.UploadFormat, out_dir: str, checkpoint_dir: str,
                        files_per_trigger: int | None = None, available_now: bool = True):
    """Parse arriving upload lines; good rows and quarantined lines per batch."""
    stream = table_stream(spark, landing_dir, table, T.FILE_LINES_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = U.classify_lines(batch, fmt).filter(F.col("status") != "skip")
        store.write_table(U.good_rows(classified, fmt), _batch_path(out_dir, "good", batch_id))
        store.write_table(U.rejected_lines(classified),
                          _batch_path(out_dir, "rejected", batch_id))

    return run(stream, handle, out_dir, checkpoint_dir, available_now)


def parsed_rows(spark: SparkSession, out_dir: str, part: str = "good") -> DataFrame | None:
    """Good rows (or quarantined lines) parsed so far, one per (file, line)."""
    rows = committed(spark, out_dir, part)
    if rows is None:
        return None
    # A line re-sent in a later file version is one row: the last batch wins.
    cols = [c for c in rows.columns if c not in ("file_name", "line_no", "batch_id")]
    latest = rows.groupBy("file_name", "line_no").agg(
        F.max(F.struct("batch_id", *cols)).alias("r"))
    return latest.select("file_name", "line_no", *[F.col(f"r.{c}").alias(c) for c in cols])


# --- current match versions ---------------------------------------------------

def current_matches_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                           checkpoint_dir: str, files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Keep the newest version of each arriving match (per batch, reduced on read)."""
    stream = table_stream(spark, landing_dir, "matches", T.MATCHES_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_table(R.current_matches(batch), _batch_path(out_dir, "versions", batch_id))

    return run(stream, handle, out_dir, checkpoint_dir, available_now)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Newest version of every match seen so far (greatest ``ingested_at`` wins)."""
    versions = committed(spark, out_dir, "versions")
    if versions is None:
        return None
    cols = [c for c in versions.columns if c not in ("match_id", "ingested_at", "batch_id")]
    best = versions.groupBy("match_id").agg(F.max(F.struct("ingested_at", *cols)).alias("v"))
    return best.select("match_id", *[F.col(f"v.{c}").alias(c) for c in cols],
                       F.col("v.ingested_at").alias("ingested_at"))


# --- pair counts ----------------------------------------------------------------

def pair_counts_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Running meeting counts: each batch adds the pairs its new edges form.

    New edges are the batch's records (one per row_no) not seen in earlier
    batches; they pair with the earlier edges of their matches and with each
    other.  Edges and increments are stored per batch id and computed only
    from earlier batches, so a replayed batch reproduces the same increments.
    """
    stream = table_stream(spark, landing_dir, "match_players", T.MATCH_PLAYERS_SCHEMA,
                          files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tasks = tasks_for(batch)
        rows = R.participation_edges(R.player_records(batch, tasks))
        earlier = committed(spark, out_dir, "edges")
        if earlier is not None:
            earlier = earlier.filter(F.col("batch_id") < batch_id).drop("batch_id")
            rows = rows.join(earlier.select("match_id", "row_no"), ["match_id", "row_no"],
                             "left_anti")
        new = rows.select("match_id", "account_id", "row_no")
        store.write_table(new, _batch_path(out_dir, "edges", batch_id))
        new = spark.read.parquet(_batch_path(out_dir, "edges", batch_id))
        increments = P.pair_counts(new, tasks=tasks)
        if earlier is not None:
            old = earlier.join(new.select("match_id").distinct(), "match_id", "left_semi")
            increments = dealt(increments.unionByName(_cross_pairs(new, old)), tasks, "actor_a", "actor_b")
        increments = increments.groupBy("actor_a", "actor_b").agg(F.sum("n").alias("n"))
        store.write_table(increments, _batch_path(out_dir, "pairs", batch_id))

    return run(stream, handle, out_dir, checkpoint_dir, available_now)


def _cross_pairs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pairs of one new and one earlier edge of the same match, different accounts."""
    a = P.match_members(new).select("match_id", F.col("account_id").alias("x"),
                                    F.col("mult").alias("mx"))
    b = P.match_members(old).select("match_id", F.col("account_id").alias("y"),
                                    F.col("mult").alias("my"))
    pairs = a.join(b, "match_id").filter(F.col("x") != F.col("y"))
    return pairs.select(F.least("x", "y").alias("actor_a"), F.greatest("x", "y").alias("actor_b"),
                        (F.col("mx") * F.col("my")).alias("n"))


def pair_count_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Meeting counts so far: the sum of all committed batch increments."""
    inc = committed(spark, out_dir, "pairs")
    if inc is None:
        return None
    return (dealt(inc, tasks_for(inc), "actor_a", "actor_b")
            .groupBy("actor_a", "actor_b").agg(F.sum("n").cast("bigint").alias("n"))
            .filter(F.col("n") > 0))


# --- match scores -----------------------------------------------------------------

SUM_COLUMNS = [f"sum_{m}" for m in R.MEASURES]
CNT_COLUMNS = [f"cnt_{m}" for m in R.MEASURES]


def match_sums_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                      checkpoint_dir: str, files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Per-match running sums and counts of the six measures from arriving records."""
    stream = table_stream(spark, landing_dir, "match_players", T.MATCH_PLAYERS_SCHEMA,
                          files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = R.player_records(batch).filter(F.col("account_id").isNotNull())
        earlier = committed(spark, out_dir, "seen")
        if earlier is not None:
            earlier = earlier.filter(F.col("batch_id") < batch_id)
            rows = rows.join(earlier.select("match_id", "row_no"), ["match_id", "row_no"],
                             "left_anti")
        store.write_table(rows.select("match_id", "row_no"), _batch_path(out_dir, "seen", batch_id))
        sums = rows.groupBy("match_id").agg(
            F.count(F.lit(1)).alias("players"),
            *[F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in R.MEASURES],
            *[F.count(m).alias(f"cnt_{m}") for m in R.MEASURES])
        store.write_table(sums, _batch_path(out_dir, "sums", batch_id))

    return run(stream, handle, out_dir, checkpoint_dir, available_now)


def match_score_table(spark: SparkSession, sums_dir: str, current: DataFrame | None,
                      match_ids: DataFrame) -> DataFrame:
    """Scores from the running sums of every match in ``match_ids``, outcome from ``current``."""
    sums = committed(spark, sums_dir, "sums")
    if sums is None:
        per = match_ids.select("match_id").distinct()
        averages = per.select("match_id", *[F.lit(None).cast("double").alias(f"avg_{m}")
                                            for m in R.MEASURES])
    else:
        total = sums.groupBy("match_id").agg(
            *[F.sum(c).alias(c) for c in SUM_COLUMNS + CNT_COLUMNS])
        averages = match_ids.select("match_id").distinct().join(total, "match_id", "left") \
            .select("match_id", *[F.when(F.col(f"cnt_{m}") > 0,
                                         F.col(f"sum_{m}") / F.col(f"cnt_{m}"))
                                  .alias(f"avg_{m}") for m in R.MEASURES])
    if current is None:
        current = match_ids.select("match_id", F.lit(None).cast("boolean").alias("radiant_win"))
    return S.weighted_scores(averages, current)
