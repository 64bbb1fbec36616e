"""Finding benchmark texts in training documents.

The windows of benchmark words are a small hash set that is broadcast.  One scan
over the documents hashes each of their windows and looks it up.  The outer words
verify a hit.  Which items a window stands for is kept apart:
windows of a common template share one set of items, so a document that lists a
whole benchmark costs no more than its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.expressions import let
from cograph.llm.frames import carried, order_id, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmark windows that may be broadcast; about 60 bytes each.  More are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def _words(text: str) -> Column:
    """Hashes of the words in a column: letters, digits and characters beyond ASCII.
    Only A-Z are lower-cased, as other letters may depend on what surrounds them."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(words: Column, width: int) -> Column:
    """Every run of ``width`` words: its place, a hash of it, and its outer words to
    verify a hit.  Fewer words are one run; what lies behind them is null and leaves
    the hash as it is."""
    def window(at: Column) -> Column:
        run = [F.get(words, at + k) for k in range(width)]
        return F.struct(at.alias("start"), F.xxhash64(*run).alias("hash"), run[0].bitwiseXOR(F.coalesce(*reversed(run))).alias("outer"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))), window)


def contaminated_words(docs: DataFrame, benchmark: DataFrame, width: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Which words of each document lie in a window of ``width`` consecutive
    words of a benchmark item; a shorter item is one window of its own length.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the
    benchmark; other columns are ignored.  Returns for every document row:
    ``doc_id``, ``text``, ``n_words``, ``hits`` (positions of the words hit,
    ascending) and ``items`` (ids as text, ascending).  Null texts and texts
    without words hit nothing.  Repeated items count once.  The columns named in
    ``keep`` come along in the struct ``kept``.
    """
    listed = (benchmark.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("words")).where("size(words) > 0")
              .select("item", F.least(F.size("words"), F.lit(width)).alias("length"), F.explode(_windows(F.col("words"), width)).alias("window")))
    grams = stored(listed.groupBy("length", "window.hash", "window.outer").agg(F.array_sort(F.collect_set("item")).alias("items"))
                   .withColumn("kind", F.xxhash64("items")), "benchmark_windows")
    lengths = [row.length for row in grams.select("length").distinct().collect()]
    known = grams.select("length", "hash", "outer", "kind")
    if grams.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", order_id().alias("place"), F.xxhash64("text").alias("version"), *carried(keep))
    kept = [c for c in texts.columns if c == "kept"]
    key = ["place", "version"]
    windows = let(_words("text"), lambda words: F.concat(*[_windows(words, n) for n in lengths or [width]]))
    # A text shorter than the window has a single run, which an item of the same words matches.
    found = texts.select(*key, F.explode(windows).alias("window")).select(*key, "window.*").join(known, ["hash", "outer"])
    found = stored(found.groupBy(key).agg(F.collect_set(F.struct("start", "length")).alias("runs"), F.collect_set("kind").alias("kinds")), "benchmark_hits")
    items = (found.select(*key, F.explode("kinds").alias("kind"))
             .join(grams.select("kind", F.explode("items").alias("item")).distinct(), "kind")
             .groupBy(key).agg(F.array_sort(F.collect_set("item")).alias("items")))
    hits = stored(found.select(*key, F.expr(
        "array_sort(array_distinct(flatten(transform(runs, r -> sequence(r.start, r.start + r.length - 1)))))").alias("hits"))
        .join(items, key), "benchmark_positions")
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SEPARATORS.replace("[", "[^", 1))).cast("long")
    # Whatever the size of the corpus, only texts and hits of one place meet.
    return texts.join(hits.hint("merge"), key, "left").select(
        "doc_id", "text", *kept, n_words.alias("n_words"), F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_hits(text: str, hits: str) -> Column:
    """The text in a column without the words at the positions in ``hits`` and
    what separates each from the word before it."""
    word = SEPARATORS.replace("[", "[^", 1)
    parts = F.regexp_extract_all(F.col(text), F.lit(f"(?:{SEPARATORS})?{word}"), F.lit(0))
    cut = let(parts, lambda p: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), F.col(hits)), lambda i: F.get(p, i)), ""))
    return F.when(F.size(hits) > 0, cut).otherwise(F.col(text))
