"""Web hosts judged by the quality of their labelled pages, with rules that come first.

Most hosts have few labelled pages, so a host's share of good pages is drawn
towards that of its registered domain, the domain's towards its suffix, and the
suffix's towards that of all pages. Each level is a beta-binomial model whose
prior weighs as many pages as fits the spread between its members. A host is
blocked when even the upper bound of its share of good pages is too low.

Only Spark expressions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import stored

#: A host needs this share of good pages, with a bound of so many deviations.
LEAST_GOOD = 0.5
DEVIATIONS = 1.645


#: Suffixes of several labels under which domains are registered; any other suffix is the last label.
SUFFIXES = tuple(f"{second}.{top}" for top, seconds in {
    "uk": "ac co gov ltd me net nhs org plc police sch", "au": "asn com edu gov id net org", "nz": "ac co geek gen govt iwi maori net org school",
    "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or pe re", "cn": "ac com edu gov net org", "tw": "com edu gov idv net org",
    "hk": "com edu gov idv net org", "sg": "com edu gov net org", "my": "com edu gov net org", "th": "ac co go in net or", "id": "ac co go my or sch web",
    "in": "ac co edu firm gen gov ind net org res", "pk": "com edu gov net org", "br": "com edu gov net org", "ar": "com edu gob gov net org",
    "mx": "com edu gob net org", "co": "com edu gov net org", "pe": "com edu gob net org", "tr": "com edu gov net org", "il": "ac co gov net org",
    "za": "ac co gov net org web", "ke": "ac co go ne or", "ng": "com edu gov net org", "eg": "com edu gov net org", "sa": "com edu gov net org",
    "ua": "com edu gov net org", "pl": "com edu gov net org", "pt": "com edu gov org", "es": "com edu gob nom org", "gr": "com edu gov net org",
    "at": "ac co gv or", "hu": "co org", "vn": "com edu gov net org", "ph": "com edu gov net org",
}.items() for second in seconds.split())


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(part(r"(?s)\A.*?://([^/?#]*)"), capitals, small), part(r"(?s)\A.*?://[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (as a struct of rule and verdict) for the host or a parent domain whose path begins the url's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shrink(members: DataFrame) -> DataFrame:
    """``members`` (n, n_good, prior) with the beta posterior's mean and upper bound.

    The prior's weight follows from how much more the members' shares spread
    than the binomial counts alone would explain, over all members of the level.
    """
    prior = F.col("prior")
    spread = members.where("n > 0").agg(
        F.sum(F.pow(F.col("n_good") - F.col("n") * prior, 2) / F.col("n")).alias("found"),
        F.sum(prior * (1 - prior)).alias("expected"), F.sum(F.col("n") * prior * (1 - prior)).alias("scale")).first()
    excess = max(0.0, (spread.found or 0) - (spread.expected or 0)) / spread.scale if spread.scale else 0.0
    weight = min(1000.0, max(1.0, 1 / excess - 1)) if excess else 1000.0
    good, bad = F.col("n_good") + weight * prior, F.col("n") - F.col("n_good") + weight * (1 - prior)
    mean = good / (good + bad)
    return members.withColumn("share", mean).withColumn("upper", mean + DEVIATIONS * F.sqrt(mean * (1 - mean) / (good + bad + 1)))


def host_shares(pages: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """(host, n, n_good, share, upper) for every host of ``pages`` (host, good); ``good`` is null where unlabelled.

    A registered domain is the host's longest suffix, from ``suffixes`` or its
    last label, with one label more.
    """
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), n), ".")
    size = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        size = F.when(last(F.lit(n)).isin([s for s in suffixes if s.count(".") + 1 == n]), n).otherwise(size)
    hosts = stored(
        pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("n_good"))
        .withColumn("suffix", last(size)).withColumn("domain", last(size + 1)), "hosts")
    level = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good"))
    # One page more of each outcome keeps the overall share away from 0 and 1.
    overall = (F.sum("n_good") + 1) / (F.sum("n") + 2)
    share = hosts.agg(F.coalesce(overall, F.lit(0.5))).first()[0]
    tops = _shrink(level("suffix").withColumn("prior", F.lit(share)))
    domains = _shrink(level("suffix", "domain").join(tops.select("suffix", F.col("share").alias("prior")), "suffix"))
    return _shrink(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain")).select("host", "n", "n_good", "share", "upper")


def judge_pages(pages: DataFrame, rules: list[Rule], url: str = "url", good: str = "good") -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``good`` holds the labelled outcome of a page, or null. A url without a host
    counts as the host of empty name. Columns of ``pages`` with these names are
    replaced.
    """
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    shares = stored(host_shares(parts.select("host", F.col(good).alias("good"))), "host-shares").select("host", (F.col("upper") < LEAST_GOOD).alias("poor"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (parts.join(shares, "host").withColumn("rule", found)
            .withColumn("verdict", F.coalesce("rule.verdict", F.when(F.col("poor"), "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule")).drop("poor"))
