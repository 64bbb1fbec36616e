"""Finding credentials, and telling live-looking ones from copied examples.

Fixed formats are found by their patterns.  Long mixed strings without a known
format are only candidates: the corpus decides.  Each value's hash is counted
over distinct repositories and owners.  A value that several owners publish is
an example that people copy; one that stays with a single owner looks live, and
only then does a candidate without a known format count as a finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.expressions import match_spans
from cograph.llm.frames import stored

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# Format unknown: long, with capitals, small letters and digits.
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+"
KINDS = ("assign", "access", "hex", "mixed")
EXAMPLE_OWNERS = 2  # from so many owners on, a value is an example


def _spans(text: Column) -> Column:
    """All findings and candidates: kind (its place in KINDS), start, end and value."""
    def of(kind: int, pattern: str, value, holds) -> Column:
        named = F.transform(match_spans(text, pattern), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), value(m["found"]).alias("value")))
        return F.filter(named, lambda m: holds(m["value"]))

    whole = lambda found: found
    mixed = lambda v: v.rlike("[A-Z]") & v.rlike("[a-z]") & v.rlike("[0-9]")
    return F.concat(of(0, ASSIGN, lambda found: F.regexp_extract(found, ASSIGN, 2), lambda v: F.length(v) >= 6),
                    of(1, ACCESS, whole, lambda v: F.length(v) >= 20),
                    of(2, HEX.replace("+", "{24,}+"), whole, lambda v: F.length(v) >= 24),
                    of(3, MIXED, whole, mixed))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``doc_id`` and ``secrets`` for every row, ordered by start and kind.

    A secret has ``kind`` (assign, access, hex or mixed), ``start`` and ``end``
    in characters, and ``live``: whether its value stays with one owner.  Values
    of kind mixed are listed only if live and outside the others.  Takes
    ``doc_id``, ``text`` and the named columns; others are ignored.  Null texts
    have no secrets.  A null repository or owner isn't counted, and a value
    without any known owner isn't live.
    """
    found = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.expr("uuid()").alias("row"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), _spans(F.coalesce("text", F.lit(""))).alias("spans")), "secrets")
    values = (found.where("size(spans) > 0").select("row", "repository", "owner", F.explode("spans").alias("span"))
              .withColumn("digest", F.sha2("span.value", 256)))
    # Distinct first, so that a value that everyone copies is thinned out before it is counted.
    uses = values.select("digest", "repository", "owner").distinct()
    owners = uses.groupBy("digest", "owner").agg(F.count("repository").alias("n")).groupBy("digest").agg(
        F.count("owner").alias("n_owners"), F.sum("n").alias("n_repositories"))
    live = (F.col("n_owners") > 0) & (F.col("n_owners") < EXAMPLE_OWNERS)
    judged = (values.join(owners, "digest").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.kind", "span.end", live.alias("live"), "n_owners", "n_repositories"))).alias("spans")))
    listed = F.expr("""filter(spans, s -> s.kind < 3 or (s.live and
        not exists(spans, o -> o.kind < 3 and o.start < s.end and s.start < o.end)))""")
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", "row").join(judged, "row", "left").select("doc_id", F.coalesce(
        F.transform(listed, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                               s["live"].alias("live"), s["n_owners"].alias("n_owners"),
                                               s["n_repositories"].alias("n_repositories"))),
        F.array()).alias("secrets"))
