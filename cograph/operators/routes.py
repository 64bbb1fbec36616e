"""Shortest paths between accounts for a whole table of questions, searched from both ends.

Accounts that share a match are linked; one hop is one link.  Each question keeps the
accounts at some number of hops from its source and from its target.  If a link joins
the two sides, a path is found; otherwise the side with fewer links ahead grows by one
hop.  So a very active account is hardly ever passed through, and the work follows the
questions, not questions times accounts.

Among shortest paths, the one counts whose steps back from the target have the smallest
match, then the smallest account.  A ``way`` lists these steps (match, account, match, ...),
so that is the smallest way.  For two linked accounts only their first match matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.operators.pairs import first_meetings
from cograph.session import saved, tasks_for

ENDS = ["source", "target"]


def contact_links(edges: DataFrame) -> DataFrame:
    """(account, contact, match_id): who met whom, in both directions, and their smallest match."""
    edges = saved(edges.select("match_id", "account_id"), "route_edges")
    met = first_meetings(edges, tasks_for(edges))
    both = F.explode(F.array(F.struct(F.col("actor_a").alias("account"), F.col("actor_b").alias("contact")),
                             F.struct(F.col("actor_b").alias("account"), F.col("actor_a").alias("contact"))))
    return saved(met.select(both.alias("link"), "match_id").select("link.*", "match_id"), "route_links")


def _steps(*parts: str) -> Column:
    """The way made of ``parts``: columns of ways, matches and accounts."""
    return F.concat(*[F.col(p) if p.endswith("way") else F.array(p) for p in parts])


def _links_of(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """The links of ``accounts`` alone.  A stored list of them is mostly small enough to
    filter the links where they are read, before a join has to move and sort them."""
    return links.join(saved(accounts.select("account").distinct(), "route_accounts"), "account", "left_semi")


def _links_that_join(sides: DataFrame, links: DataFrame, plans: DataFrame) -> DataFrame:
    """(source, target, way) of the questions whose sides are joined by a link.

    One side leads.  Either each of its accounts is looked up with each of the other side,
    or its links are followed to the other: whatever is least for the question.
    """
    sides = sides.join(plans.select(*ENDS, "pairs", "near_leads"), ENDS)
    leading = sides.filter("near = near_leads").select(*ENDS, "near", "account", "way", "pairs")
    others = sides.select(*ENDS, (~F.col("near")).alias("near"), F.col("account").alias("contact"), F.col("way").alias("other_way"))
    links = _links_of(leading, links)
    looked_up = leading.filter("pairs").join(others, [*ENDS, "near"]).join(links, ["account", "contact"])
    followed = leading.filter("NOT pairs").join(links, "account").join(others, [*ENDS, "near", "contact"])
    way = F.when(F.col("near"), _steps("other_way", "match_id", "account", "way")).otherwise(_steps("way", "match_id", "contact", "other_way"))
    ways = looked_up.select(*ENDS, way.alias("way")).unionAll(followed.select(*ENDS, way.alias("way")))
    return ways.groupBy(*ENDS).agg(F.min("way").alias("way"))


def shortest_ways(links: DataFrame, questions: DataFrame) -> DataFrame:
    """(source, target, hops, way) of the (source, target, max_depth) that are near enough.

    ``questions`` are distinct pairs of different accounts.
    """
    ahead = saved(links.groupBy("account").agg(F.count(F.lit(1)).alias("ahead")), "route_contacts")
    no_steps = F.array().cast("array<bigint>").alias("way")
    open_questions = saved(questions.filter("max_depth > 0"), "route_questions")
    # The accounts of both sides; those that are ``near`` belong to the source.
    starts = F.explode(F.array(*[F.struct(F.lit(end == "source").alias("near"), F.col(end).alias("account")) for end in ENDS]))
    sides = open_questions.select(*ENDS, starts.alias("start"), no_steps).select(*ENDS, "start.*", "way").join(ahead, "account")
    found = [open_questions.select(*ENDS, F.lit(0).alias("hops"), no_steps).limit(0)]
    while not open_questions.isEmpty():
        sizes = sides.groupBy(*ENDS).agg(*[x for name, own in (("near", F.col("near")), ("far", ~F.col("near")))
                                           for x in (F.count_if(own).alias(name), F.sum(F.when(own, F.col("ahead"))).alias(f"{name}_ahead"))])
        pairs = F.col("near") * F.col("far") <= F.least("near_ahead", "far_ahead")
        # Of pairs, the accounts of the smaller side lead, so that fewer links are read.
        near_leads = F.when(pairs, F.col("near") <= F.col("far")).otherwise(F.col("near_ahead") <= F.col("far_ahead"))
        # A side without accounts has seen all it can reach: its question is dropped here.
        plans = saved(open_questions.join(sizes.filter("near > 0 AND far > 0"), ENDS)
                      .select(*ENDS, "max_depth", pairs.alias("pairs"), near_leads.alias("near_leads"),
                              (F.col("near_ahead") <= F.col("far_ahead")).alias("grow_near")), "route_plans")
        hops = len(found)
        met = saved(_links_that_join(sides, links, plans), "route_ways")
        found.append(met.select(*ENDS, F.lit(hops).alias("hops"), "way"))
        open_questions = saved(plans.filter(F.col("max_depth") > hops).join(met, ENDS, "left_anti"), "route_questions")
        if not open_questions.isEmpty():
            left = sides.join(open_questions.select(*ENDS, "grow_near"), ENDS)
            way = F.when(F.col("near"), _steps("match_id", "account", "way")).otherwise(_steps("way", "match_id", "contact"))
            growing = left.filter("near = grow_near")
            grown = (growing.join(_links_of(growing, links), "account").select(*ENDS, "near", F.col("contact").alias("account"), way.alias("way"))
                     .groupBy(*ENDS, "near", "account").agg(F.min("way").alias("way")))
            sides = saved(grown.join(ahead, "account").unionByName(left.filter("near != grow_near").drop("grow_near")), "route_side")
        open_questions = open_questions.select(*ENDS, "max_depth")
    return reduce(DataFrame.unionAll, found)


def _path_text(path: str = "path") -> Column:
    return F.expr(f"concat_ws(' -> ', transform({path}, n -> format_string('[%s: %d]', n.kind, n.id)))")


def answer_routes(edges: DataFrame, requests: DataFrame, with_paths: bool = True) -> DataFrame:
    """Answer (request_id, src_account, dst_account, max_depth) path questions.

    ``edges``: (match_id, account_id), distinct.  found is true when source equals
    target (0 hops, both non-null) or the shortest hop count is at most max_depth;
    accounts without edges (unknown, anonymous) link to nothing.  With ``with_paths``
    the answer carries one shortest path and its text.
    """
    questions = (requests.filter("src_account != dst_account")
                 .groupBy(F.col("src_account").alias("source"), F.col("dst_account").alias("target"))
                 .agg(F.max("max_depth").alias("max_depth")))
    ways = shortest_ways(contact_links(edges), questions).withColumnsRenamed({"source": "src_account", "target": "dst_account"})
    near = (F.when(F.col("src_account") == F.col("dst_account"), 0)
            .when(F.col("hops") <= F.col("max_depth"), F.col("hops")))
    answers = (requests.join(ways, ["src_account", "dst_account"], "left")
               .select("request_id", "src_account", "dst_account", near.isNotNull().alias("found"), near.alias("hops"), "way"))
    if not with_paths:
        return answers.drop("way")
    ids = F.reverse(F.concat(F.array("dst_account"), F.coalesce("way", F.array().cast("array<bigint>"))))
    nodes = F.transform(ids, lambda id, i: F.struct(F.when(i % 2 == 0, "Player").otherwise("Match").alias("kind"), id.alias("id")))
    answers = answers.withColumn("path", F.when(F.col("found"), nodes)).drop("way")
    return answers.withColumn("path_text", F.when(F.col("found"), _path_text()))
