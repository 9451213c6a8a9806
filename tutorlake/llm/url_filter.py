"""Judging page urls by fixed rules, and by the reputation of their host where no rule fits.

A host's reputation is its share of good pages, shrunk the less it is known: a
beta-binomial prior passes from all pages to the suffix, from there to the
registered domain and to the host. How strongly each level shrinks is estimated
from how much the groups of that level differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep, read

#: (host and path, verdict); a rule covers its host, all subdomains, and all paths that start with its own.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
#: Suffixes of more than one part under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")
#: A host is blocked once even the upper bound of its share of good pages is below this.
LEAST_GOOD = 0.5
#: Standard deviations between the estimate and the bound.
BOUND_WIDTH = 1.64


def _parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits `host` and `path`, and its verdict; of equal rules the first."""
    rule = verdict = F.lit(None).cast("string")
    for text, outcome in sorted(reversed(rules), key=lambda r: len(r[0])):
        site, slash, path = text.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _concentration(groups: DataFrame, parent: Column) -> float:
    """The strength of the prior, in pages, by the spread of the groups around their parents' means."""
    p = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), parent))
    row = groups.where("n > 0").agg(
        F.sum((F.col("good") - F.col("n") * p) ** 2 / (F.col("n") * p * (1 - p))).alias("spread"),
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n")).first()
    if not row.groups or row.n <= row.groups:
        return 10.0
    overlap = (row.spread - row.groups) / (row.n - row.groups)  # the correlation of pages of one group
    return 1 / min(0.9, max(1e-3, overlap)) - 1


def host_reputation(hosts: DataFrame) -> DataFrame:
    """`hosts` (host, n, good: labelled and good pages) with mean and upper bound of the share of good pages."""
    suffix = F.when(F.substring_index("host", ".", -2).isin(*LONG_SUFFIXES), F.substring_index("host", ".", -2)).otherwise(
        F.substring_index("host", ".", -1))
    hosts = hosts.withColumn("suffix", suffix).withColumn("domain", F.when(
        F.instr("suffix", ".") > 0, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)

    def shrunk(groups: DataFrame, parent: Column, name: str) -> DataFrame:
        strength = _concentration(groups, parent)
        return groups.withColumn(name, (F.col("good") + strength * parent) / (F.col("n") + strength)).withColumn(
            "known", F.col("n") + strength)

    suffixes = shrunk(suffixes, F.lit(overall), "suffix_mean").select("suffix", "suffix_mean")
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("suffix_mean"), "domain_mean").select("domain", "domain_mean")
    hosts = shrunk(hosts.join(domains, "domain"), F.col("domain_mean"), "good_share")
    spread = F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (F.col("known") + 1))
    return hosts.select("host", "good_share", (F.col("good_share") + BOUND_WIDTH * spread).alias("upper_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share) for every row of `pages` (page_id, url).

    `outcomes` (page_id, good) labels some pages as good (1) or bad (0); other
    values are ignored and a page's repeated labels are averaged. A null url, or
    one without `://`, has an empty host, which has a reputation like any other.
    """
    host, path = _parts(F.col("url").cast("string"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.where("good in (0, 1) and page_id is not null").groupBy("page_id").agg(F.avg("good").alias("good"))
    hosts = keep(parsed.join(known, "page_id", "left").groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")), "host-outcomes")
    rule, verdict = _matching_rule(rules)
    by_host = F.when(F.col("upper_bound") < LEAST_GOOD, "block").otherwise("allow")
    return parsed.join(host_reputation(hosts), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "good_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the table `pages`.

    The last number in a page's path is the id of the document taken from it, so
    the quality in `labels` tells whether the page was good.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    numbered = pages.withColumn("doc_id", F.expr(r"try_cast(regexp_extract(url, '/([0-9]{1,18})(\\.html|/)?([?#].*)?$', 1) as long)"))
    outcomes = numbered.join(read(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    return judge_pages(pages, outcomes.select("page_id", F.col("quality").alias("good")))
