"""Judges URLs by rules and, where no rule fits, by trust that spreads over links between hosts.

Personalised PageRank carries trust from hosts whose judged pages are allowed
along their links, and distrust from hosts with blocked pages against the links:
a host is as suspect as the hosts it links to are on average, however many others
link to them.  Hosts are linked by the absolute links in their pages, and a host
with its parent domain in both directions.  A host is blocked when the share of
distrust in all that reached it exceeds a threshold.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.session import cut_lineage

#: ``(host, path, verdict)``.  A rule fits its host and subdomains, for paths that start with its own.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
ROUNDS = 10
MOST_DISTRUST = 0.5
#: Counts as trust for every host, so that a trace of distrust blocks none: half of what a seed keeps for itself.
BENEFIT_OF_DOUBT = (1 - DAMPING) / 2
_LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty for a null one or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The fitting rule with the longest host and path, as ``struct<rule, verdict>``; null if none fits."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` links between hosts, from ``pages`` with ``host`` and linked hosts ``links``."""
    linked = pages.select(F.col("host").alias("src"), F.explode("links").alias("dst")).distinct()
    hosts = linked.select(F.explode(F.array("src", "dst")).alias("host")).union(pages.select("host")).distinct()
    labels = F.split("host", r"\.")
    # every domain above the host that has two labels at least
    above = F.transform(
        F.sequence(F.lit(0), F.size(labels) - 2), lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    chain = hosts.filter(F.size(labels) > 2).select(above.alias("chain"))
    steps = chain.select(F.explode(F.arrays_zip(F.col("chain").alias("src"), F.slice("chain", 2, 1 << 20).alias("dst"))))
    family = steps.select("col.*").filter("dst is not null")
    both = family.union(family.select("dst", "src"))
    return linked.union(both).filter("src != dst and src != '' and dst != ''").distinct()


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``(host, trust, distrust)`` after so many rounds from ``seeds`` with the same columns.

    Trust flows from ``src`` to ``dst``, split evenly over the links of ``src``.
    Distrust flows back: ``src`` receives the mean over its links, so neither the
    size of the graph nor the number of hosts that link to ``dst`` thins it out.
    """
    links = cut_lineage(links)
    out_links = cut_lineage(links.groupBy("src").agg((1 / F.count(F.lit(1))).alias("share")))
    none = F.lit(0.0)
    forward = links.join(out_links, "src").select("src", "dst", F.col("share").alias("trusts"), none.alias("distrusts"))
    back = links.join(out_links, "src").select(F.col("dst").alias("src"), F.col("src").alias("dst"), none, "share")
    arcs = cut_lineage(forward.union(back))
    ends = arcs.select(F.col("dst").alias("host"), none.alias("trust"), none.alias("distrust"))
    sums = F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")
    start = cut_lineage(seeds.unionByName(ends).groupBy("host").agg(*sums))
    ranks = start
    for _ in range(rounds):
        received = arcs.join(ranks, arcs["src"] == ranks["host"]).select(
            F.col("dst").alias("host"),
            (damping * F.col("trusts") * F.col("trust")).alias("trust"),
            (damping * F.col("distrusts") * F.col("distrust")).alias("distrust"),
        )
        kept = start.select("host", *((F.lit(1 - damping) * F.col(c)).alias(c) for c in ("trust", "distrust")))
        ranks = cut_lineage(received.unionByName(kept).groupBy("host").agg(*sums))
    return ranks


def judge_urls(pages: DataFrame, rules=RULES, most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust)``, one row per row of ``pages``.

    ``verdict`` is the longest fitting rule's.  Without one it is ``block`` if
    the share of distrust in all that reached the host exceeds
    ``most_distrust``, else ``allow``; so hosts that nothing is known of, and
    URLs without a host, are allowed.
    """
    url, html = F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        _lower(url_part(url, 1)).alias("host"),
        url_part(url, 2).alias("path"),
        F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(_LINK), 1), _lower)).alias("links"),
    )
    judged = cut_lineage(parsed.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules)))
    by_verdict = [
        F.avg(F.coalesce((F.col("by_rule.verdict") == verdict).cast("double"), F.lit(0.0))).alias(name)
        for verdict, name in (("allow", "allowed"), ("block", "blocked"))
    ]
    shares = judged.groupBy("host").agg(*by_verdict)
    seeds = shares.select(
        "host",
        F.when(F.col("allowed") > 0, 1 - F.col("blocked")).otherwise(0.0).alias("trust"),
        F.col("blocked").alias("distrust"),
    )
    ranks = spread_trust(seeds, host_links(judged))
    total = F.col("trust") + F.col("distrust") + BENEFIT_OF_DOUBT
    hosts = cut_lineage(ranks.select("host", (F.col("distrust") / total).alias("distrust")))
    by_host = F.when(F.col("distrust") > most_distrust, "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", by_host).alias("verdict"),
        "distrust",
    )
