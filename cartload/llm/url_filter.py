"""URL filters: fixed rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk
towards that of its registered domain, which is shrunk towards its public
suffix and that towards all hosts. Each step is a beta-binomial posterior. How
strongly a level pulls is estimated from how much its members differ (method
of moments), so a host with few labels is judged by its surroundings. A host
is blocked when even the lower bound of its posterior is above the bad share
that is tolerated.

Defined results: a url that is null or lacks ``://`` has an empty host and an
empty path, and such pages share one reputation. Without any label every host
is allowed. Repeated rows are judged alike. All other columns are kept, except
that columns named like the new ones are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOLERATED = 0.3  # share of bad pages
BOUND_Z = 1.645  # the bound holds with 95 %
# Second-level labels under which country registries sell names, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Lower-case host and path of a url; both empty if it has no scheme."""
    url = F.coalesce(url, F.lit(""))
    pattern = "(?s)://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def longest_rule(host: F.Column, path: F.Column, rules: tuple[Rule, ...]) -> tuple[F.Column, F.Column]:
    """Name and verdict of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r.name))

    def first(value) -> F.Column:
        fits = [
            F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
            for r in ordered
        ]
        return F.coalesce(*fits, F.lit(None).cast("string"))

    return first(lambda r: r.name), first(lambda r: r.verdict)


def _level_strength(groups: DataFrame, prior: float) -> float:
    """How many labels the prior of a level is worth, from the spread of its groups' bad shares."""
    share = F.col("bad") / F.col("n")
    k, n, squares, spread = groups.where("n > 0").agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * (share - prior) ** 2)
    ).first()
    noise = prior * (1 - prior)
    if not k or k < 2 or noise == 0:
        return 100.0
    free = n - squares / n - (k - 1)
    likeness = (spread - noise * (k - 1)) / (noise * free) if free > 0 else 0
    return min(1000.0, max(1.0, 1 / likeness - 1)) if likeness > 0 else 1000.0


def host_reputation(pages: DataFrame) -> DataFrame:
    """For every host of pages (host, bad or null): labels, posterior mean and lower bound of its bad share."""
    registry = F.col("host").rlike(rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$")

    def tail(parts: int) -> F.Column:
        return F.when(registry, F.substring_index("host", ".", -parts - 1)).otherwise(F.substring_index("host", ".", -parts))

    hosts = (
        pages.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
        .withColumn("suffix", tail(1))
        .withColumn("domain", tail(2))
    )
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    bad, n = suffixes.agg(F.sum("bad"), F.sum("n")).first()
    overall = bad / n if n else 0.0

    def shrunk(groups: DataFrame, prior: F.Column, name: str) -> DataFrame:
        strength = _level_strength(groups, overall)
        return groups.withColumn(name, (F.col("bad") + strength * prior) / (F.col("n") + strength))

    suffixes = shrunk(suffixes, F.lit(overall), "suffix_mean").select("suffix", "suffix_mean")
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("suffix_mean"), "domain_mean").select("domain", "domain_mean")
    strength = _level_strength(hosts, overall)
    a = F.col("bad") + strength * F.col("domain_mean")
    b = F.col("n") - F.col("bad") + strength * (1 - F.col("domain_mean"))
    # Lower bound of the beta posterior, through the normal shape of its log odds.
    odds = F.log(a / b) - BOUND_Z * F.sqrt(1 / a + 1 / b)
    return hosts.join(domains, "domain").select(
        "host", "n", "bad", (a / (a + b)).alias("bad_mean"),
        F.when((a > 0) & (b > 0), 1 / (1 + F.exp(-odds))).otherwise((a > 0).cast("double")).alias("bad_bound"),
    )


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, tolerated: float = TOLERATED, url: str = "url", bad: str = "bad"
) -> DataFrame:
    """Every row with host, path, the rule that decided (or null), verdict and the bound of its host's bad share.

    ``bad`` is true or false for labelled pages and null for all others.
    """
    pages = pages.drop(*({"rule", "verdict", "bad_bound"} - {url, bad}))
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    known = host_reputation(pages.select("host", F.col(bad).alias("bad"))).select("host", "bad_bound")
    return pages.join(known, "host").withColumns(
        {"rule": name, "verdict": F.coalesce(verdict, F.when(F.col("bad_bound") > tolerated, "block").otherwise("allow"))}
    )


def url_report(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for every page's url.

    A page is labelled through the document it shows, whose number is the last
    one in its path. It is bad if that document is of low quality or toxic.
    """
    labels = (
        spark.read.parquet(f"{tables}/labels.parquet")
        .groupBy("doc_id")
        .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    )
    _, path = url_parts(F.col("url"))
    pages = spark.read.parquet(f"{tables}/pages.parquet").select(
        "page_id", "url", F.regexp_extract(path, r"/(\d{1,18})[^/\d]*/?$", 1).try_cast("bigint").alias("doc_id")
    )
    return judge_urls(pages.join(labels, "doc_id", "left")).select(
        "page_id", "host", "path", "rule", "verdict", "bad_bound"
    )
