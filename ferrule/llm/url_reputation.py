"""Judging URLs by rules and, where none applies, by the reputation of their host.

Pages that a rule covers are the labelled outcomes.  Blocked and allowed pages
are counted by host, registered domain and suffix, and each level's rate is
shrunk towards that of the level above it by a beta prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Second-level labels that registries sell names under, as in ``example.co.uk``.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Normal quantile of a one-sided bound of 95 percent.
CONFIDENCE = 1.645


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that covers the page, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, _, start = rule.partition("/")
        covers = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The name below the public suffix: two labels, or three under a registry's own label."""
    labels = F.split(host, r"\.")
    size = F.size(labels)
    registry = (size > 2) & F.get(labels, size - 2).isin(*REGISTRY_LABELS) & (F.length(F.get(labels, size - 1)) == 2)
    return F.when(registry, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrunk(blocked: Column, pages: Column, prior: Column, strength: float) -> Column:
    return (blocked + prior * strength) / (pages + strength)


def judge_pages(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    strength: float = 10.0,
    limit: float = 0.5,
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``risk_bound`` of every page.

    ``rules`` are pairs of a prefix ``host/path`` and ``allow`` or ``block``; the
    longest that covers a page decides.  Other pages are blocked if even the
    lower bound of their host's posterior rate of blocked pages exceeds
    ``limit``.  A host without labelled pages has only the rates of the levels
    above it to go by.  ``strength`` is the number of pages that a level's prior
    counts as.

    A null url, or one without ``://``, has an empty host and path; such pages
    share the reputation of the empty host.  Repeated rows count as pages of
    their own.  Other columns are not read.  Counts are aggregated before they
    are shuffled, so a host with most of the pages is no burden.
    """
    url = F.col(url_col).cast("string")
    read = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = read.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = ruled.groupBy("host").agg(
        F.count_if(F.col("_rule.verdict") == "block").alias("blocked"), F.count("_rule").alias("labelled")
    )
    domain = registered_domain(F.col("host"))
    levels = hosts.withColumn("domain", domain).withColumn("suffix", F.substring(F.col("domain"), F.locate(".", F.col("domain")) + F.lit(1), F.length("domain")))
    domains = levels.groupBy("suffix", "domain").agg(F.sum("blocked").alias("d_blocked"), F.sum("labelled").alias("d_labelled"))
    suffixes = domains.groupBy("suffix").agg(F.sum("d_blocked").alias("s_blocked"), F.sum("d_labelled").alias("s_labelled"))
    everywhere = suffixes.agg(((F.sum("s_blocked") + 1) / (F.sum("s_labelled") + 2)).alias("overall"))
    rated = (
        suffixes.crossJoin(F.broadcast(everywhere))  # one row
        .select("suffix", _shrunk(F.col("s_blocked"), F.col("s_labelled"), F.col("overall"), strength).alias("s_rate"))
        .join(domains, "suffix")
        .select("domain", _shrunk(F.col("d_blocked"), F.col("d_labelled"), F.col("s_rate"), strength).alias("d_rate"))
    )
    a = F.col("blocked") + F.col("d_rate") * strength
    n = F.col("labelled") + F.lit(strength)
    mean = a / n
    reputation = levels.join(rated, "domain").select(
        "host", F.greatest(F.lit(0.0), mean - CONFIDENCE * F.sqrt(mean * (1 - mean) / (n + 1))).alias("risk_bound")
    )
    return ruled.join(reputation, "host").select(
        "id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("risk_bound") > limit, "block").otherwise("allow")).alias("verdict"),
        "risk_bound",
    )
