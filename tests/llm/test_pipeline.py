"""Every stage of the corpus pipeline on odd rows.  All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline as P

WORDS = "the quick brown fox jumps over a lazy dog and runs far away from it while nobody looks at them".split()
ITEM = "which of these planets has the most moons around it right now"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [" ".join(WORDS[i:] + WORDS[:i]) + f" {i * 7919}" for i in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, None), (21, ""), (22, "12 34"), (23, texts[3]), (23, texts[3]), (None, "some more words without an id"),
                                                    (24, "long " + "word " * 20_000), (25, f"{texts[0][:60]}. {ITEM}! mail me at a.b@example.org {texts[5]}"), (26, ITEM)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "k") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM, "k"), (2, None, "k")], "item_id long, text string, kept string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_stages_take_odd_rows_and_no_rows(spark, tables):
    folder, docs = tables
    for name, stage in P.STAGES:
        found = stage(spark, docs, folder)
        assert found.count() > 0 and stage(spark, docs.limit(0), folder).count() == 0, name
        assert name == "tokens" or found.columns == docs.columns, name


def test_benchmark_passages_go(spark, tables):
    folder, docs = tables
    found = {r.doc_id: r for r in P.remove_benchmark_passages(spark, docs, folder).collect()}
    assert 26 not in found and "planets" not in found[25].text and found[25].n_chars == len(found[25].text)
    assert found[20].text is None and found[1].text == docs.where("doc_id = 1").first().text


def test_personal_data_is_masked(spark, tables):
    found = {r.doc_id: r.text for r in P.mask_personal_data(spark, tables[1], tables[0]).collect()}
    assert "me at [email] the" not in found[25] and "[email]" in found[25] and found[20] is None


def test_only_wanted_languages_stay(spark):
    rows = [(i, " ".join((w.split() * 5)[i % 7:]), lang, "s", 1, "k") for lang, w in (("aa", "kato lipo menu"), ("bb", "xarg wolth brun")) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert P.keep_known_languages(spark, docs, "").count() == 60
    assert {r.lang for r in P.keep_known_languages(spark, docs, "", wanted=["bb"]).collect()} == {"bb"}


def test_whole_run(spark, tables):
    found = ids(P.run(spark, tables[0]))
    assert 24 in found and 25 in found and None in found and not {20, 21, 22, 26} & set(found) and found.count(23) + found.count(3) == 1
