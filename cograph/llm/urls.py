"""Judging web addresses by rules given and rules learned.

A given rule names a host and the beginning of a path; of those that fit an
address the longest decides.  Addresses that no rule fits are judged by
association rules: FP-growth mines combinations of address tokens that go with
a blocked address, rules below a support or confidence are dropped, and an
index from token to rule finds those that an address fulfils.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.frames import stored

BLOCKED = "verdict=block"
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.9


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of the addresses in a column; both empty without ``://``."""
    begin = F.locate("://", F.col(url))
    rest = F.when(begin > 0, F.substring(F.col(url), begin + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def match_rules(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``ruling`` to ``page_id`` and ``url``.

    ``rules`` are few: verdict, host and beginning of a path.  A rule fits its
    host and every subdomain.  ``rule`` and ``ruling`` are null if none fits.
    """
    host, path = host_and_path("url")
    parts = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    fitting = F.array(*[F.when(
        ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(start)),
        F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("ruling")))
        for verdict, name, start in rules])
    best = F.array_max(fitting)
    return parts.withColumns({"rule": best["rule"], "ruling": best["ruling"]})


def _tokens() -> Column:
    """Distinct words of the host and path, each marked with where it stands; numbers say nothing."""
    def marked(part: str) -> Column:
        words = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.rlike(r"^\p{N}+$"))
        return F.transform(words, lambda w: F.concat(F.lit(part + ":"), w))
    return F.array_distinct(F.concat(marked("host"), marked("path")))


def mine_rules(labelled: DataFrame, named: set[str]) -> DataFrame:
    """Token combinations (``antecedent``) that go with a blocked address, from
    rows with ``host``, ``path`` and ``ruling``.  Words that the given rules name
    are left out: they would only repeat what made the labels.

    Combinations double with each token, so only those that can tell more are
    mined.  Tokens that always occur together are one item, a list of which any
    token will do.  An item that is a rule by itself needs no others, and one in
    too few blocked addresses is in no rule.
    """
    telling = F.filter(_tokens(), lambda t: ~F.substring_index(t, ":", -1).isin(named))
    addresses = labelled.select(telling.alias("tokens"), (F.col("ruling") == "block").alias("blocked"))
    total = addresses.count()
    # Tokens with equal counts and equal sums of address hashes are in the same addresses.
    items = stored(addresses.select("blocked", F.xxhash64("tokens").alias("address"), F.explode("tokens").alias("token"))
                   .groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"),
                                         F.sum(F.shiftright("address", 32)).alias("high"), F.sum(F.col("address").bitwiseAND(2**32 - 1)).alias("low"))
                   .where(F.col("n_blocked") >= math.ceil(LEAST_SUPPORT * total))
                   .groupBy("n", "n_blocked", "high", "low").agg(F.array_sort(F.collect_list("token")).alias("item")), "address_items")
    confidence = F.col("n_blocked") / F.col("n")
    alone = items.where(confidence >= LEAST_CONFIDENCE).select(
        F.array("item").alias("antecedent"), confidence.alias("confidence"), (F.col("n_blocked") / F.lit(total)).alias("support"))
    # Each is in a hundredth of the addresses at least, so they are few.
    others = {row.item[0]: row.item for row in items.where(confidence < LEAST_CONFIDENCE).select("item").collect()}
    if not others:
        return alone
    baskets = addresses.select(F.concat(F.filter("tokens", lambda t: t.isin(list(others))), F.when(
        F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    whole = F.create_map(*[part for first, item in others.items() for part in (F.lit(first), F.array(*map(F.lit, item)))])
    return alone.unionAll(model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        F.transform("antecedent", lambda first: whole[first]).alias("antecedent"), "confidence", "support"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    Takes ``page_id`` and ``url``; other columns are ignored.  The addresses that
    a rule decides are the labels for mining.  An address that neither kind of
    rule blocks is allowed, also a null one.
    """
    judged = match_rules(pages, rules)
    named = {word for _, name, start in rules for word in re.split(r"[./]", name + start)}
    mined = mine_rules(judged.where("ruling is not null"), named)
    index = mined.select(F.xxhash64("antecedent").alias("learned"), F.size("antecedent").alias("needed"),
                         F.posexplode("antecedent").alias("part", "item")).select("learned", "needed", "part", F.explode("item").alias("token"))
    # The verdict hangs on host and path alone, so each distinct pair is looked up once.
    places = judged.where("ruling is null").select("host", "path").distinct()
    blocked = (places.select("host", "path", F.explode(_tokens()).alias("token")).join(index, "token")
               .groupBy("host", "path", "learned", "needed").agg(F.expr("bit_count(bit_or(shiftleft(1L, part)))").alias("met")).where("met = needed")
               .select("host", "path", F.lit("block").alias("learned_verdict")).distinct())
    return judged.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "learned_verdict", F.lit("allow")).alias("verdict"))
