"""Mixing sources into one training order whose make-up changes over time.

Every source has a weight schedule over training time, which runs from 0 to 1.
The integral of its schedule is the source's weight, and weights share out all
words.  A source too small for its share is repeated up to a limit; what it still
can't fill goes to the others by their weights.  The words of a source are laid
out in a fixed random order of its documents.  Inverting the integral of the
schedule turns a place in that order into a training time, and sorting by this
time mixes the sources: around any time, each has the share its weight has then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.llm.expressions import WORD_PATTERN
from cograph.llm.frames import carried, numbered, order_id, stored

Schedule = Sequence[tuple[float, float]]  # (time, weight), straight lines in between

# Weights 1, 2 and 3 over the whole run: one fades out, one stays, one comes up.
SCHEDULES: Sequence[Schedule] = (((0, 1.5), (1, 0.5)), ((0, 2), (1, 2)), ((0, 1.5), (1, 4.5)))
SLICE_ROWS = 4096  # documents of a source whose sizes one window adds up, about


def _pieces(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Begin, length, first and last weight of each straight piece, and the integral before it."""
    out, before = [], 0.0
    for (begin, first), (end, last) in zip(schedule, schedule[1:]):
        out.append((float(begin), float(end - begin), float(first), float(last), before))
        before += (end - begin) * (first + last) / 2
    return out


def _weight(schedule: Schedule) -> float:
    return sum(length * (first + last) / 2 for _, length, first, last, _ in _pieces(schedule))


def _time(demand: Column, pieces: Column) -> Column:
    """The time at which the integral of a schedule reaches ``demand``."""
    piece = F.element_at(F.filter(pieces, lambda p: p["before"] <= demand), -1)
    rest = demand - piece["before"]
    slope = (piece["last"] - piece["first"]) / piece["length"]
    speed = piece["first"] + F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * rest, F.lit(0.0)))
    return piece["begin"] + F.when(speed > 0, F.least(2 * rest / speed, piece["length"])).otherwise(0.0)


def _targets(sources: DataFrame, most_uses: int) -> DataFrame:
    """Adds ``target``: the words a source gives.  What is beyond ``most_uses`` times
    its size is shared out again until no source is above that."""
    level, full = None, -1
    capped = F.lit(False)
    while True:
        total, rest, weights, now_full = sources.agg(
            F.sum("source_size"), F.sum("source_size") - F.coalesce(F.sum(F.when(capped, most_uses * F.col("source_size"))), F.lit(0)),
            F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if now_full == full or not weights:
            break
        full, level = now_full, (rest or 0) / weights
        capped = F.col("weight") * level >= most_uses * F.col("source_size")
    return sources.withColumn("target", F.when(capped, (most_uses * F.col("source_size")).cast("double"))
                              .otherwise(F.col("weight") * F.lit(level or 0.0)))


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most_uses: int = 3,
                source: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Which documents train a model, how often and when, in the order of their first use.

    Takes ``doc_id``, ``text`` and the source column; other columns are ignored,
    but those named in ``keep`` come along in the struct ``kept``.  Sources get
    the ``schedules`` in turn, by code point, a null source last.  Returns for
    every row: ``doc_id``, ``size`` (its words; a null text has none),
    ``source_size``, ``target`` (words that the source gives), ``taken`` and
    ``uses``, a list of ``time`` and ``words``.  Nothing is taken from a document
    more than ``most_uses`` times.  The last use in a source ends where its target
    is reached, so it may be a part of the document.  The same documents give the
    same mix, however they are stored.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(order_id(), "text"), 1).alias("draw"), *carried(keep)), "sizes")
    kept = [c for c in sized.columns if c == "kept"]
    kind = F.array(*[F.struct(F.lit(_weight(s)).alias("weight"), F.array(*[
        F.struct(*[F.lit(v).alias(n) for v, n in zip(p, ("begin", "length", "first", "last", "before"))]) for p in _pieces(s)]).alias("pieces"))
        for s in schedules])
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                       F.col("source").asc_nulls_last())
    sources = _targets(sources.withColumn("weight", kind[(F.col("number") % len(schedules)).cast("int")]["weight"]), most_uses)

    # A third of all rows may have one source, so its sizes are added up in slices.
    slices = F.floor(F.col("rows") / SLICE_ROWS) + 1
    dealt = (sized.join(F.broadcast(sources) if sources.count() <= 100_000 else sources, sized["source"].eqNullSafe(sources["source"]))
             .select(sized["*"], "number", "source_size", "target", (F.shiftright("draw", 31) * slices / F.lit(2.0**32)).cast("long").alias("slice")))
    inside = Window.partitionBy("number", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("number", "slice").agg(F.sum("size").alias("words")).select(
        "number", "slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    placed = (dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(earlier, ["number", "slice"])
              .withColumn("begin", F.col("ahead") + F.col("inside")).withColumn("wanted", F.round("target").cast("long")))

    weight, pieces = (kind[(F.col("number") % len(schedules)).cast("int")][c] for c in ("weight", "pieces"))

    def use(turn: Column) -> Column:
        begin = turn * F.col("source_size") + F.col("begin")
        words = F.greatest(F.least(F.col("wanted") - begin, F.col("size")), F.lit(0))
        return F.struct(_time((begin + words / 2) / F.col("wanted") * weight, pieces).alias("time"), words.alias("words"))

    uses = F.when(F.col("wanted") > 0, F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_uses - 1)), use), lambda u: u["words"] > 0))
    return (placed.select("doc_id", "size", "source_size", "target", *kept, F.coalesce(uses, F.array()).alias("uses"))
            .select("doc_id", "size", "source_size", "target", F.expr("aggregate(uses, 0L, (sum, u) -> sum + u.words)").alias("taken"), "uses", *kept)
            .orderBy(F.expr("get(uses, 0).time").asc_nulls_last(), "doc_id"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document, sorted by training time."""
    others = [c for c in mixed.columns if c not in ("uses", "taken")]
    return mixed.select(*others, F.explode("uses").alias("use")).select(*others, "use.time", "use.words").orderBy("time", "doc_id")
