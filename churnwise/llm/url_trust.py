"""URL filter: written rules first, then trust and distrust spread over host links.

Trust flows from hosts that the rules allow to the hosts they link to. Distrust flows
the other way, from blocked hosts to those that link to them. Both are personalised
PageRank over one edge per pair of hosts, and each host is judged by its two scores.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.workspace import stored

# A rule covers a host with its subdomains, and the paths that begin with its own.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
DAMPING = 0.85
# Passes between two looks at the change, and the change at which the spread has settled.
PASSES = 5
SETTLED = 0.001
# Share of a seed's own score above which distrust counts.
LEAST_DISTRUST = 0.05

LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of ``url``; both are empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": _lower(F.regexp_extract(url, parts, 1)), "path": F.regexp_extract(url, parts, 2)})


def rule_for(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        own, slash, rest = text.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target) once per pair of different hosts: links in the pages, and subdomains with their parents."""
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("target"))
    hosts = pages.select("host").distinct()
    parent = hosts.withColumn("parent", F.regexp_extract("host", r"^[^.]+\.([^.]+\.[^.]+.*)$", 1))
    near = parent.join(hosts.withColumnRenamed("host", "parent"), "parent")
    return (
        linked.select(F.col("host").alias("source"), _lower(F.regexp_replace("target", r"^[^@]*@|:\d+$", "")).alias("target"))
        .unionByName(near.select(F.col("host").alias("source"), F.col("parent").alias("target")))
        .unionByName(near.select(F.col("parent").alias("source"), F.col("host").alias("target")))
        .where("source <> target and source <> '' and target <> ''")
        .distinct()
    )


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score): personalised PageRank of both kinds from ``seeds`` (kind, host, seed).

    ``trust`` follows the links, ``distrust`` goes against them. Scores sum to one at
    most for each kind.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"))
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"))
    edges = forward.unionByName(back)
    degree = edges.groupBy("kind", "host").agg(F.count(F.lit(1)).alias("degree"))
    edges = stored(edges.join(degree, ["kind", "host"]))
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    seeds = stored(seeds.join(total, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("seed")))
    base = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("score"))
    scores = seeds.withColumnRenamed("seed", "score")
    while True:
        now = scores
        for _ in range(PASSES):
            moved = edges.join(now, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (DAMPING * F.col("score") / F.col("degree")).alias("score")
            )
            now = moved.unionByName(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        now = stored(now)
        before = scores.withColumn("score", -F.col("score"))
        change = now.unionByName(before).groupBy("kind", "host").agg(F.sum("score").alias("by"))
        if (change.agg(F.sum(F.abs("by"))).first()[0] or 0.0) < SETTLED:
            return now
        scores = now


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url, html).

    Hosts of which the rules allow or block more than half of the pages are seeds. A
    page no rule fits is blocked if its host has at least ``LEAST_DISTRUST`` of a seed's
    own distrust and more distrust than trust. Pages without a host are allowed.
    """
    named = with_host(pages.select("page_id", "url", "html"))
    rule, says = rule_for(rules, F.col("host"), F.col("path"))
    ruled = named.withColumns({"rule": rule, "says": says})
    share = lambda verdict: F.avg((F.coalesce("says", F.lit("")) == verdict).cast("int"))
    hosts = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    kinds = F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")
    seeds = stored(hosts.select("host", kinds).where("seed > 0.5"))
    least = seeds.groupBy("kind").agg((LEAST_DISTRUST * (1 - DAMPING) / F.sum("seed")).alias("least"))
    scores = spread(host_links(named), seeds).join(F.broadcast(least), "kind")
    judged = scores.groupBy("host").agg(
        *(F.coalesce(F.max(F.when(F.col("kind") == k, F.col("score") / F.col("least"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust"))
    )
    blocked = (F.col("distrust") >= 1) & (F.col("distrust") > F.col("trust"))
    return ruled.drop("html").join(judged, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("says", F.when(blocked, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def run_judge_urls(spark: SparkSession, source: str) -> DataFrame:
    """Verdict for the url of every page."""
    return judge(spark.read.parquet(f"{source.rstrip('/')}/pages.parquet"))
