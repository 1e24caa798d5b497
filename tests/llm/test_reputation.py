from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lendwise.llm.reputation import host_of, host_reputation, judge_pages, path_of


@pytest.mark.parametrize(
    ("url", "host", "path"),
    [
        ("HTTP://WWW.Example.COM/En/a?b=/c#d", "www.example.com", "/En/a"), ("x://a.net", "a.net", ""), ("a.net/en/", "", ""),
        (None, "", ""), ("http://a?://b/c", "a", ""), ("http://É.com#/x", "É.com", ""), ("http://a\n.com/b\nc", "a\n.com", "/b\nc"),
    ],
)
def test_parts_of_a_url(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(host_of(F.col("url")), path_of(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_longest_rule_wins(spark):
    urls = {
        "http://example.com/en/1": ("example.com/en/", "block"), "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://m.www.example.com/en/": ("www.example.com/en/", "allow"), "http://myexample.com/en/": ("com/", "allow"),
        "http://a.net/es/": ("net/es/", "block"), "http://a.net/es": (None, "allow"), "http://telecom/": (None, "allow"),
        "http://example.com": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in judge_pages(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_reputation_shrinks_small_hosts(spark):
    """Made-up outcomes: one bad host with many pages, one with a single page, and good neighbours."""
    rows = [("bad.a.org", True)] * 200 + [("new.b.org", True)] + [(f"h{i}.b.org", i % 10 == 0) for i in range(100)] * 5
    rows += [("unseen.a.org", None)]
    found = {row["host"]: row for row in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["bad.a.org"]["mean"] > 0.9 > found["new.b.org"]["mean"] > found["h1.b.org"]["mean"]
    assert found["new.b.org"]["deviation"] > found["bad.a.org"]["deviation"]
    assert found["unseen.a.org"]["mean"] > found["h1.b.org"]["mean"]


def test_sites_under_a_suffix_of_two_parts_are_told_apart(spark):
    """Made-up outcomes of two unrelated sites."""
    rows = [("www.a.co.uk", True)] * 200 + [("www.b.co.uk", False)] * 200 + [("new.a.co.uk", None), ("new.b.co.uk", None)]
    found = {row["host"]: row["mean"] for row in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["new.a.co.uk"] > 0.9 and found["new.b.co.uk"] < 0.1


def test_hosts_full_of_blocked_pages_are_blocked(spark):
    urls = [f"http://spam.net/fr/{i}" for i in range(300)] + ["http://spam.net/other", "http://fine.net/other"] + ["http://fine.net/en/"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_pages(pages)
    found = {row["page_id"]: row["verdict"] for row in judged.collect()}
    assert (found[300], found[301], len(found)) == ("block", "allow", len(urls))
    assert "Python" not in judged._jdf.queryExecution().toString()
    assert judge_pages(pages.limit(0)).collect() == []


def _plain_posterior(outcomes):
    """Shrink rates from all pages to suffix, domain and host with plain sums."""
    levels = [lambda h: "", lambda h: h.rsplit(".", 1)[-1], lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    bad, pages = zip(*[(Counter(), Counter()) for _ in levels], strict=True)
    for host, outcome in outcomes:
        for level, name in enumerate(levels):
            pages[level][name(host)] += 1
            bad[level][name(host)] += outcome
    mean, weight = {"": bad[0][""] / pages[0][""]}, {}
    for level in (1, 2, 3):
        parent = {levels[level](h): mean[levels[level - 1](h)] for h, _ in outcomes}
        beyond = possible = 0.0
        for group, n in pages[level].items():
            chance = parent[group] * (1 - parent[group])
            if n > 1:
                beyond += n * (bad[level][group] / n - parent[group]) ** 2 - chance
                possible += (n - 1) * chance
        share = beyond / possible if possible else 1.0
        prior = min(max(1 / share - 1, 1.0), 1000.0) if share > 0 else 1000.0
        weight = {group: n + prior for group, n in pages[level].items()}
        mean = {group: (bad[level][group] + parent[group] * prior) / weight[group] for group in weight}
    return {h: (round(m, 9), round((m * (1 - m) / (weight[h] + 1)) ** 0.5, 9)) for h, m in mean.items()}


def test_posterior_equals_plain_version(spark):
    pick = Random(1)
    hosts = [f"{a}.{b}.{c}" for a in ("www", "shop") for b in "xyz" for c in ("com", "org")]
    rate = {h: pick.random() for h in hosts}
    outcomes = [(h, pick.random() < rate[h]) for h in hosts for _ in range(pick.randrange(1, 30))]
    found = host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()
    assert {r["host"]: (round(r["mean"], 9), round(r["deviation"], 9)) for r in found} == _plain_posterior(outcomes)
