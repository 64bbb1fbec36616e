"""Tokens, languages, benchmark hits, quality, secrets, personal data and addresses.

All texts, credentials and addresses are made up for the test.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from cograph.llm import bpe, contamination, language, personal, quality, secrets, urls

ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "a"), (4, "a"), (None, "the the the the the the the the the the the the"), (5, "x" * 30_000), (6, "word " * 20_000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, blank, long and repeated texts; other columns with names that operators use."""
    return spark.createDataFrame([(i, t, None, "s", "x", 1) for i, t in ODD],
                                 "doc_id long, text string, lang string, source string, found string, row int")


def test_tokens_equal_another_encoder(spark, odd):
    tokens = bpe.read_ranks()
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens)})
    texts = [t for _, t in ODD] + ["It's 12½ ٣ <|endoftext|> ▁a", "\x1c a \x85  b\n\n  c", "𝒳🎉 é", "y" + " " * 300 + "z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.decode_tokens(bpe.encode_texts(docs, tokens), tokens).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_languages(spark, odd):
    words = {"aa": "kato lipo menu", "bb": "xarg wolth brun", "cc": "ñeci óla quim"}
    rows = [(i, " ".join((w.split() * 5)[i % 7:]), lang) for lang, w in words.items() for i in range(30)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "lipo kato", "x"), (2, "BRUN wolth", "x"), (3, "12 !!", "x"), (4, None, "x")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.identify_languages(asked, model, keep=["score"]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert found[3].score == 0 and found[1].kept.score == "x"
    unlearned = language.fit_languages(odd)
    assert {r.lang_pred for r in language.identify_languages(odd, unlearned).collect()} == {"und"}
    assert language.identify_languages(odd, model, keep=odd.columns).count() == len(ODD)


@pytest.mark.parametrize("lang", [None, "aa"])
def test_language_stage_keeps_texts_with_letters(spark, lang):
    docs = spark.createDataFrame([(1, "kato lipo", lang), (2, "12 !!", lang), (3, None, lang), (4, "é", lang)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_benchmark_hits(spark, odd):
    passage = "One two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so, {passage.upper()}! end"), (2, passage[8:]), (3, "is short item here"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, "Short item"), (9, None), (10, "..."), (7, passage)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contaminated_words(docs, items).select(
        "*", contamination.without_hits("text", "hits").alias("left")).collect()}
    assert (found[1].hits, found[1].items, found[1].n_words) == (list(range(1, 12)), ["7"], 13)
    assert found[1].left == "so! end"
    assert (found[2].hits, found[3].hits, found[3].items, found[4].n_words) == ([], [1, 2], ["8"], 0)
    assert contamination.contaminated_words(odd, items).count() == len(ODD)
    assert contamination.contaminated_words(docs, items.limit(0)).where("size(hits) > 0").count() == 0


def test_quality(spark, odd):
    found = {r.doc_id: r for r in quality.judge_quality(odd).collect()}
    assert found[1].n_words == 0 and found[1].base_failed and not found[2].kept
    assert found[None].n_repeat_words == 12 and found[6].n_repeat_words == 20_000
    lines = spark.createDataFrame([(1, "a b\na b\n\n\nc # $\na b", "x")], "doc_id long, text string, lang string")
    row = quality.judge_quality(lines).first()
    assert (row.n_dup_lines, row.n_symbols, row.word_chars) == (2, 2, 9)


def test_long_words_can_be_common(spark):
    docs = spark.createDataFrame([(i, f"{word} " * 60, "x") for i, word in enumerate(["alpha", "gamma"])], "doc_id long, text string, lang string")
    assert all(r.distance > 0.1 for r in quality.judge_quality(docs).collect())


def test_secrets(spark, odd):
    mixed = "Zk3" + "aB9x" * 10
    rows = [(i, f"é token = 'abc{i}defg' AKIA{'A' * 16} {mixed if i == 1 else ''} {'0f' * 13} pwd", owner) for i, owner in ((1, "o1"), (2, "o2"), (3, None))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).collect()}
    assert [s.kind for s in found[1]] == ["assign", "access", "mixed", "hex"] and [s.kind for s in found[2]] == ["assign", "access", "hex"]
    assert [s.live for s in found[1]] == [True, False, True, False]  # what both owners have is an example
    assert (found[1][0].start, found[1][0].end) == (2, 19)
    assert not any(r.secrets for r in secrets.find_secrets(odd).collect() if r.doc_id not in (5, None))


def test_personal_data(spark, odd):
    rows = [(i, f"Member: m{i}k77x, Member: user{i}@x.org. total: {i}00000 ip 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = personal.learn_labels(docs)
    assert labels == ["member"]
    first = personal.find_personal_data(docs, labels).where("doc_id = 1").first()
    assert first.masked == "Member: [labelled], Member: [email]. total: 100000 ip [ip].5 300.1.1.1, [card]"
    assert personal.find_personal_data(odd, []).where("size(spans) > 0").count() == 0


def test_labels_do_not_depend_on_the_size_of_the_corpus(spark, monkeypatch):
    few = spark.range(6).selectExpr("id as doc_id", "concat('member: user', id, '@x.org, member: k77', id, 'x total: 12345') as text")
    many = spark.range(1300).selectExpr("id + 10 as doc_id", "array_join(transform(sequence(0, 999), k -> concat('total: ', 100000 + 1000 * id + k)), ' ') as text")
    assert personal.learn_labels(few.unionAll(many)) == ["member"]
    sent = personal.find_personal_data(few, ["member"], keep=["text"]).collect()
    monkeypatch.setattr(personal, "MOST_SENT", 0)
    table = personal.learn_labels(few)
    assert [r.label for r in table.collect()] == ["member"]
    joined = personal.find_personal_data(few, table, keep=["text"]).collect()
    assert sorted(joined) == sorted(sent) and all("member: [labelled] total" in r.masked for r in joined)


def test_long_values_are_masked_whole(spark):
    values = ["k7" + "x" * 200, "x" * 200 + "7"]
    docs = spark.createDataFrame([(i, f"member: {value} end") for i, value in enumerate(values)], "doc_id long, text string")
    assert {r.masked for r in personal.find_personal_data(docs, ["member"]).collect()} == {"member: [labelled] end"}


def test_words_before_known_data_find_other_data(spark):
    # Made-up people and numbers.
    seeds = [(i, f"Hello, write to my box at user{i}@x.org or so. It took 2024{i:03} steps and then 2023{i:03} more.") for i in range(10)]
    others = [(20, "You find my box at Q7-31X, room 12345."), (21, "my box" + " " * 90 + "at Q7-55X"), (22, "Label" + " " * 90 + ": Q7-55X")]
    docs = spark.createDataFrame(seeds + others, "doc_id long, text string")
    labels = personal.learn_labels(docs)
    assert labels == ["box at"]
    masked = {r.doc_id: r.masked for r in personal.find_personal_data(docs, [*labels, "label"]).collect()}
    assert masked[21] == "my box" + " " * 90 + "at [labelled]" and masked[22] == "Label" + " " * 90 + ": [labelled]"
    assert masked[3] == seeds[3][1].replace("user3@x.org", "[email]")


def test_formats_equal_plain_patterns():
    import random
    draw = random.Random(2)
    for _ in range(5000):
        text = "".join(draw.choice("01255..@@a-+ ().b") for _ in range(draw.randrange(40)))
        plain = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal.formatted_spans(text) if s[0] < 2] == plain


def test_urls(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/")]
    spam = [(i, f"http://s{i}.pills-shop.net/x") for i in range(30)]
    pages = spark.createDataFrame([*spam, (100, "HTTP://B.A.NET/en/1?q"), (101, "http://xnet/"), (102, None), (103, "no address"),
                                   (104, "http://pills-shop.org/y"), (104, "http://pills-shop.org/y"), (105, "http://a.net")], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found[100] == ("b.a.net", "/en/1", "a.net/en/", "allow") and found[1][2:] == ("net/", "block")
    assert found[101][2:] == (None, "allow") and found[102] == found[103] == ("", "", None, "allow")
    assert found[104][2:] == (None, "block") and found[105][2:] == (None, "allow")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_urls_with_many_words(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/")]
    common = "-".join(f"w{k}" for k in range(25))
    blocked = [f"http://s{i}.net/shop/{common}/pills" for i in range(30)] + [f"http://s{i}.net/{common}/shop/cheap-watch-clock" for i in range(30)]
    allowed = [f"http://a.net/en/{common}/shop/{word}" for word in ("cheap", "watch-clock") for _ in range(20)]
    asked = {"pills": "block", "shop": "allow", "w3": "allow", "cheap": "allow", "watch-clock": "allow",
             "cheap-watch": "block", "clock/cheap": "block", "w1-w24-shop": "allow"}
    pages = spark.createDataFrame(list(enumerate([*blocked, *allowed, *(f"http://q.org/{path}" for path in asked)])), "page_id long, url string")
    found = {r.path[1:]: r.verdict for r in urls.judge_urls(pages, rules).where("host = 'q.org'").collect()}
    assert found == asked
