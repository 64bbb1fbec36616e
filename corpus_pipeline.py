"""From raw documents to training tokens, in five stages.

Each stage takes all that the one before it kept and returns the columns of the
documents table; the last returns tokens.  Stages are written as tables and read
again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm import bpe, contamination, language, personal, similar
from cograph.llm.frames import stored, table

MOST_HIT_PERCENT = 50  # of a document's words; with more, nothing worth keeping is left


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str, wanted: Sequence[str] | None = None) -> DataFrame:
    """Documents stay whose text is clearly in one language, and in a ``wanted`` one
    if any are named.  Null and empty texts go, as do others without a letter.
    Without labels there is no language to tell, and only these go."""
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(language.has_letter("text"))
    found = language.identify_languages(docs, model, keep=docs.columns)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous"))
    return (known if wanted is None else known.where(F.col("lang_pred").isin(*wanted))).select("kept.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near copies stays, the one with the smallest id.
    Null and empty texts are copies of nothing; equal rows stay once."""
    return similar.one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Benchmark passages are cut from the texts; documents that mostly consist of them go.
    Null and empty texts stay as they are."""
    found = contamination.contaminated_words(docs, table(spark, base_dir, "benchmark"), keep=docs.columns)
    return _with_text(docs, found.where(100 * F.size("hits") <= MOST_HIT_PERCENT * F.col("n_words"))
                      .select("kept", contamination.without_hits("text", "hits").alias("text")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The kind in brackets takes the place of personal data.  A null text stays null."""
    found = personal.find_personal_data(docs, personal.learn_labels(docs), keep=docs.columns)
    return _with_text(docs, found.select("kept", F.col("masked").alias("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of what they decode to.  A null text has none."""
    tokens = bpe.read_ranks()
    return bpe.decode_tokens(bpe.encode_texts(docs, tokens), tokens).select(
        "doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def _with_text(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The kept columns in their order, with the new text and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("kept")[c]).alias(c) for c in docs.columns])


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
