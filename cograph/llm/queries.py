"""Ready queries over the document, page and benchmark tables of a folder.

Each runs an operator with production parameters over its whole table and
returns one row per document or page, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm import (bpe, byte_repeats, contamination, curriculum, language, passages, personal, quality, secrets, similar, urls,
                         whitening)
from cograph.llm.frames import table

REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = table(spark, base_dir, "documents")
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 3 = 1"), F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes of every document."""
    tokens = bpe.read_ranks()
    encoded = bpe.encode_texts(table(spark, base_dir, "documents"), tokens)
    return bpe.decode_tokens(encoded, tokens).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return passages.repeated_passages(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.expr(REMOVED).alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = contamination.contaminated_words(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it reads like its language."""
    return quality.judge_quality(table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of those with a known format, and all spans."""
    found = secrets.find_secrets(table(spark, base_dir, "documents"))
    known = [F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *known, F.sha2(F.expr(listed.format("filter(secrets, s -> s.kind != 'mixed')")), 256).alias("base_sha256"),
                        F.expr(listed.format("secrets")).alias("spans"), F.expr("size(filter(secrets, s -> s.live))").cast("long").alias("n_live"))


URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be read, by its address."""
    return urls.judge_urls(table(spark, base_dir, "pages"), URL_RULES)


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of that with a known format, and all spans."""
    docs = table(spark, base_dir, "documents")
    found = personal.find_personal_data(docs, personal.learn_labels(docs))
    known = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in personal.KINDS[:4]]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *known, F.sha2(F.expr(listed.format("filter(spans, s -> s.kind != 'labelled')")), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur further up."""
    return byte_repeats.repeated_bytes(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", F.expr(REMOVED).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and component of every document under near equality of their word shingles."""
    return similar.similar_documents(table(spark, base_dir, "documents"), percent=85, width=4)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and when it is first used."""
    return curriculum.mix_sources(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.size("uses").alias("n_uses"), F.expr("get(uses, 0).time").alias("first_time"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the four leading principal components, with unit variance."""
    return whitening.whiten(table(spark, base_dir, "embeddings"), components=4)
