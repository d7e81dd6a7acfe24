"""URL verdicts from rules, and from the links between hosts where no rule decides.

Rules name a host and the beginning of a path. Hosts with pages that rules allow are trusted
seeds, hosts with blocked pages are blocked seeds, each in proportion to these pages. Trust flows
from the trusted seeds along links, distrust from the blocked seeds against them (who links to a bad
host is suspect), both as personalised PageRank over the host graph. A host is blocked if more
distrust than trust reaches it, by as much as if half of its own pages were blocked.

All steps are DataFrame joins and aggregates: links are counted per pair of hosts before
anything is joined, so a host with very many pages is a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.llm.storage import stored

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.7
BLOCKED_SHARE = 0.5  # of a host's pages; distrust worth more than these blocks the host
STEPS = 16  # of propagation; what is left to flow after them is under half a per cent


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://`` or null."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, HOST_AND_PATH, 1)), F.lit(""))


def path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def parents(name: Column) -> Column:
    """A host and all domains it lies in, longest first."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def verdicts(
    pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html", key: str = "page_id"
) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` maps a host and path such as ``example.com/en/`` to a verdict. A rule fits its
    host and all subdomains where the path begins with the rule's; the longest fitting rule
    decides. Pages without a fitting rule have a null ``rule`` and the verdict of their host; a
    host that neither trust nor distrust reaches is allowed, as are pages without a host. Repeated
    rows are judged alike, null ``html`` has no links, and an empty table gives no rows.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for rule, verdict in rules.items()],
        "domain string, begins string, rule string, ruled string",
    )
    parsed = pages.select(F.col(key).alias("key"), host(url).alias("host"), path(url).alias("path"))
    hosts = parsed.select("host").distinct()
    # The rules of each host, longest first; only hosts are joined with rules, not pages.
    own = (
        hosts.withColumn("domain", F.explode(parents(F.col("host"))))
        .join(table, "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "begins", "rule", "ruled")), False).alias("rules"))
    )
    fits = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["begins"]))
    judged = parsed.join(own, "host", "left").withColumn("best", F.get(fits, F.lit(0)))
    judged = stored(judged.select("key", "host", "path", "best.rule", "best.ruled"), "judged")
    blocked = blocked_hosts(judged, host_links(pages, url, html)).withColumn("bad", F.lit(True))
    verdict = F.coalesce("ruled", F.when(F.col("bad"), "block").otherwise("allow"))
    return judged.join(blocked, "host", "left").select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"))


def host_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of them.

    A host also counts as linked with the domains it lies in that are hosts themselves.
    """
    own = pages.select(host(url).alias("source"), F.col(html).alias("html"))
    found = own.withColumn("target", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))))
    written = found.select("source", lower_ascii(F.col("target")).alias("target"))
    hosts = own.select("source").distinct()
    above = hosts.withColumn("target", F.explode(parents(F.col("source")))).join(
        hosts.select(F.col("source").alias("target")), "target", "left_semi"
    )
    both = written.union(above.select("source", "target")).union(above.select("target", "source"))
    return both.where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def blocked_hosts(judged: DataFrame, links: DataFrame) -> DataFrame:
    """Hosts that so much more distrust than trust reaches, counted in pages, that they are blocked."""
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust")
    seeds = judged.where("host != '' and ruled is not null").groupBy("host", kind.alias("kind")).agg(F.count("*").alias("pages"))
    # Distrust runs against the links, so both flow along the edges of one table.
    edges = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
        links.select(F.lit("distrust"), "target", "source", "n")
    )
    edges = stored(edges, "host-links")
    total = edges.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    edges = stored(edges.join(total, ["kind", "host"]).withColumn("part", F.col("n") / F.col("all")).select("kind", "host", "to", "part"), "host-links")
    start = stored(seeds.select("kind", "host", ((1 - DAMPING) * F.col("pages")).alias("score")), "host-seeds")
    scores = start
    for step in range(STEPS):
        moved = edges.join(scores, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("part") * F.col("score") * DAMPING).alias("score"))
        scores = moved.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 3:
            scores = stored(scores, "host-scores")
    signed = F.when(F.col("kind") == "trust", -F.col("score")).otherwise(F.col("score"))
    balance = scores.groupBy("host").agg(F.sum(signed).alias("balance"))
    sizes = judged.groupBy("host").agg(F.count("*").alias("pages"))
    return balance.join(sizes, "host").where(F.col("balance") > (1 - DAMPING) * BLOCKED_SHARE * F.col("pages")).select("host")
