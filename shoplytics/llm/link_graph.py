"""URL filter: explicit rules first, then trust and distrust spread over the link graph.

A rule allows or blocks a host, with its subdomains, below a path.  Hosts that no rule
settles are judged by the company they keep: trust flows from hosts with allowed pages along
links (a good site links to good sites), distrust flows from hosts with blocked pages
against the links (who links to bad sites is suspect).  Both are personalised PageRank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.session import Scratch

#: (verdict, host and path); the longest rule that fits a URL decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

DAMPING = 0.7
#: Scores have settled when none grows by more than this share between two saved tables.
SETTLED = 0.01
#: Steps between two saved tables.
SAVE_EVERY = 4
#: A host is blocked when trust makes up less than this share of trust and distrust.
LEAST_TRUST = 1 / 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits as (length, rule, verdict), else null.

    ``rules`` is a written policy of up to some hundred entries and part of the plan.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        inside = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        fits.append(F.when(inside & F.startswith(path, F.lit(slash + rest)),
                           F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_edges(links: DataFrame) -> DataFrame:
    """``source``, ``target`` and the share of the source's links that go to the target.

    ``links`` has ``source_url`` and ``target_url``; links within a host or without one
    don't count.
    """
    edges = (links.select(url_host(F.col("source_url")).alias("source"), url_host(F.col("target_url")).alias("target"))
             .where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("links")))
    return edges


def _shares(edges: DataFrame, source: str, target: str, kind: str) -> DataFrame:
    """Edges that carry scores from ``source`` to ``target``, each with its share."""
    total = edges.groupBy(source).agg(F.sum("links").alias("total"))
    return edges.join(total, source).select(F.lit(kind).alias("kind"), F.col(source).alias("host"), F.col(target).alias("to"),
                                            (F.col("links") / F.col("total")).alias("share"))


def propagate(edges: DataFrame, seeds: DataFrame, scratch: Scratch, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of every host reached: ``kind``, ``host``, ``score``.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``weight``, which sums to 1 per
    kind.  Trust follows the links, distrust goes against them.  Steps are repeated until no
    new host is reached and all scores have settled; they only grow, so small ones count too.
    """
    flows = scratch.save(_shares(edges, "source", "target", "trust").union(_shares(edges, "target", "source", "distrust")))
    restart = seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("score"))
    saved = scores = scratch.save(restart)
    while True:
        for _ in range(SAVE_EVERY):
            moved = scores.join(flows, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg((damping * F.sum(F.col("score") * F.col("share"))).alias("score"))
            scores = moved.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = scratch.save(scores)
        grown = scores.join(saved.withColumnRenamed("score", "old"), ["kind", "host"], "left").where(F.col("old").isNull() | (F.col("score") > F.col("old") * (1 + SETTLED)))
        settled = grown.isEmpty()
        scratch.drop(saved)
        if settled:
            return scores
        saved = scores


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every URL of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null when none fits), ``verdict``, and
    the host's ``trust`` and ``distrust``.  Hosts that neither kind of score reaches are
    allowed, as are URLs that are null or have no host.  Repeated rows are each judged.
    Other columns are not read.
    """
    with Scratch(pages.sparkSession, "link-graph") as scratch:
        url = F.col("url")
        parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
        judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
        kind = F.when(F.col("match.verdict") == "allow", "trust").otherwise("distrust")
        counts = scratch.save(judged.where("match is not null").groupBy(kind.alias("kind"), "host").agg(F.count("*").alias("n")))
        totals = counts.groupBy("kind").agg(F.sum("n").alias("total"))
        seeds = scratch.save(counts.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("weight")))
        scores = propagate(scratch.save(host_edges(links)), seeds, scratch)
        hosts = scratch.save(scores.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                                                          for k in ("trust", "distrust")]), keep=True)
    by_links = F.when(F.col("trust") < LEAST_TRUST * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_links).alias("verdict"), "trust", "distrust")
