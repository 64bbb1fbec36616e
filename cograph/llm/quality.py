"""Quality rules: repetition inside a text, and distance from its language.

A document's histogram of character classes and of its language's most common
words is compared with that of all documents in the language.  Documents
far off by Jensen-Shannon distance are rejected; short ones are not judged this
way, since few words make no histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.llm.expressions import SPACE_CHARS, let, space_words
from cograph.llm.frames import stored

COMMON_WORDS = 10
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
JUDGED_FROM_WORDS = 50
MOST_DISTANCE = 0.27


def repeated_words(words: Column, width: int = 5) -> Column:
    """Number of words in windows of ``width`` words that occur twice or more in the text."""
    def grams(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
                           lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))

    def starts(pairs: Column) -> Column:
        same = lambda p, i: (p["g"] == F.get(pairs, i - 1)["g"]) | (p["g"] == F.get(pairs, i + 1)["g"])
        return F.array_sort(F.transform(F.filter(pairs, same), lambda p: p["i"]))

    def count(positions: Column) -> Column:
        none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(positions, none, lambda done, i: F.struct(
            (done["n"] + F.least(F.lit(width), i - done["last"])).alias("n"), i.alias("last")))["n"]

    def sort(found: Column) -> Column:
        return F.array_sort(F.transform(found, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), grams), lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("bigint")).otherwise(count(let(sort(g), starts))))


def _common_words(docs: DataFrame) -> DataFrame:
    """For each language its most common words; ties go by the alphabet."""
    words = docs.select("lang", F.explode("words").alias("word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return (words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn("rank", rank)
            .where(F.col("rank") <= COMMON_WORDS).groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("common")))


def _distance(own: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    return F.expr(f"""sqrt(greatest(0, aggregate(zip_with({own}, {reference}, (p, q) ->
        (if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)) / 2), 0D, (a, x) -> a + x)))""")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``distance`` and ``kept`` for every row.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A null
    text has no words and fails.  Rows with a null language form a language of
    their own.  ``distance`` is null for texts of fewer than 50 words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("lang"), F.lit("")).alias("lang"))
    worded = texts.withColumn("words", space_words(F.col("text")))
    common = F.broadcast(_common_words(worded))  # a row for each language
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    counted = stored(worded.join(common, "lang", "left").select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[0-9]")).cast("long").alias("n_digits"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.expr("""transform(array(filter(words, w -> array_contains(common, w))),
                   own -> transform(common, c -> cast(size(filter(own, w -> w = c)) as bigint)))[0]""").alias("n_common"),
    ), "quality")

    # Shares of characters by class, then of words by common word; each half sums to one half.
    chars, words = F.greatest("chars", F.lit(1)) * 2, F.greatest("n_words", F.lit(1)) * 2
    classes = [F.col("chars") - F.col("word_chars"), F.col("n_symbols"), F.col("n_digits"), F.col("n_capitals"),
               F.col("word_chars") - F.col("n_symbols") - F.col("n_digits") - F.col("n_capitals")]
    uses = F.coalesce("n_common", F.array().cast("array<bigint>"))
    shares = F.concat(F.array(*[c / chars for c in classes]), F.transform(uses, lambda n: n / words),
                      F.array((F.col("n_words") - F.aggregate(uses, F.lit(0).cast("bigint"), lambda a, n: a + n)) / words))
    judged = counted.withColumn("shares", shares)
    bins = judged.where(F.col("n_words") >= JUDGED_FROM_WORDS).select("lang", F.posexplode("shares").alias("bin", "share"))
    references = (bins.groupBy("lang", "bin").agg(F.avg("share").alias("share")).groupBy("lang")
                  .agg(F.array_sort(F.collect_list(F.struct("bin", "share"))).alias("bins"))
                  .select("lang", F.col("bins.share").alias("reference")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    distance = F.when(F.col("n_words") >= JUDGED_FROM_WORDS, _distance("shares", "reference"))
    return (judged.join(F.broadcast(references), "lang", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MOST_DISTANCE, F.lit(True))))
