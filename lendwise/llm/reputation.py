"""Filtering pages by rules on their URL and, where no rule applies, by their host's reputation.

Reputation is learned from page outcomes (good or bad). A host with few labelled pages says little
by itself, so its rate of bad pages is shrunk: the pages of a suffix such as ``com`` are drawn
towards the overall rate, a registered domain towards its suffix, and a host towards its domain.
Each step is a beta-binomial posterior whose prior has the parent's mean; the prior's weight is
estimated from how much rates differ between siblings. A page is blocked if even the lower bound of
its host's posterior lies above a limit.

Only counts per host are shuffled, so a host that holds a third of all pages costs no more than
others. Everything here is DataFrame operations.

Defined results: a NULL URL or one without ``://`` has an empty host and path, to which no rule
applies; it is judged like any host. Without any labelled page, all pages are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus_table
from lendwise.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


#: Frequent suffixes of two labels under which unrelated sites register. Under any other suffix, the
#: registered domain is taken to be the last two labels of a host.
TWO_PART_SUFFIXES = (
    "ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
    "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Rules of the standing crawl filter.
CRAWL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``text`` and ``verdict``; NULL if none does.

    The rules are a hand-kept list and become part of the expression.
    """
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.text), rule.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix that it is registered under."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*TWO_PART_SUFFIXES)
    return (
        F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two),
        F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)),
    )


def _prior_weight(groups: DataFrame, mean: Column) -> float:
    """Pages that a prior counts for, by the spread of the groups' rates around their parents'.

    The spread beyond what chance gives for groups of their size is the variance of the true rates;
    a beta distribution with that variance has this weight. Kept between 1 and 1000.
    """
    rate, pages = F.col("bad") / F.col("pages"), F.col("pages")
    chance = mean * (1 - mean)
    row = groups.filter(pages > 1).agg(
        F.sum(pages * (rate - mean) ** 2 - chance).alias("beyond"),
        F.sum((pages - 1) * chance).alias("possible"),
    ).first()
    share = row["beyond"] / row["possible"] if row["possible"] else 1.0
    return min(max(1 / share - 1, 1.0), 1000.0) if share > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of the rate of bad pages per host, from ``host`` and ``bad`` (boolean or NULL).

    Returns ``host``, ``mean`` and ``deviation`` for every host in ``outcomes``; rows with a NULL
    ``bad`` only name their host.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad")
    )
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = materialize(hosts.withColumn("domain", domain).withColumn("suffix", suffix))
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    overall = (total["bad"] or 0) / total["pages"] if total["pages"] else 0.0

    def shrunk(groups: DataFrame) -> DataFrame:
        """Add ``mean``, the posterior mean under a prior at ``parent``, and the posterior's weight."""
        prior = _prior_weight(groups, F.col("parent"))
        weight = F.col("pages") + prior
        return groups.withColumn("mean", (F.col("bad") + F.col("parent") * prior) / weight).withColumn("weight", weight)

    def summed(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))

    suffixes = shrunk(summed("suffix").withColumn("parent", F.lit(overall)))
    domains = shrunk(summed("domain", "suffix").join(suffixes.select("suffix", F.col("mean").alias("parent")), "suffix"))
    found = shrunk(hosts.join(domains.select("domain", F.col("mean").alias("parent")), "domain"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select("host", "mean", spread.alias("deviation"))


def judge_pages(
    pages: DataFrame, rules: tuple[UrlRule, ...] = CRAWL_RULES, most_bad: float = 0.5, deviations: float = 1.64
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` for every row of ``pages``.

    The rules also label the outcomes from which hosts get their reputation: a page that a rule
    blocks is bad, any other good.
    Where no rule fits, a page is blocked if its host's rate of bad pages exceeds ``most_bad`` by so
    many standard ``deviations``.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = materialize(parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    outcomes = ruled.select("host", F.coalesce(F.col("found.verdict") == BLOCK, F.lit(False)).alias("bad"))
    known = materialize(host_reputation(outcomes))
    learned = F.when(F.col("mean") - deviations * F.col("deviation") > most_bad, BLOCK).otherwise(ALLOW)
    return ruled.join(known, "host", "left").select(
        "page_id", "host", "path",
        F.col("found.text").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"),
        F.col("mean").alias("bad_rate"),
    )


def verdicts_on_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by the crawl rules or its host's reputation."""
    return judge_pages(read_corpus_table(spark, folder, "pages"))
