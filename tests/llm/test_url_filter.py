"""URL verdicts against plain string rules and a set of listed URLs."""

import pytest
from pyspark.sql import functions as F

from tessera.llm.url_filter import RULES, bloom_filter, canonical_url, judge_urls

CASES = [
    ("http://a.Example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.example.net/fr/1?x=://b", "a.example.net", "/fr/1", "net/", "block"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("https://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
    ("x://b.org/fr/#t", "b.org", "/fr/", "org/fr/", "allow"),
    ("http://listed.org/en/5/?utm_source=a#top", "listed.org", "/en/5/", None, "block"),
    ("https://www.LISTED.org/en/5", "www.listed.org", "/en/5", None, "block"),
    ("http://listed.org/en/5?page=2", "listed.org", "/en/5", None, "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("no scheme/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://É.ORG?q", "É.org", "", None, "allow"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, c[0], "block", "x") for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "page_id long, url string, block string, verdict string")


def test_rules_and_list(spark, pages):
    listed = spark.createDataFrame([("http://listed.org/en/5",), (None,), ("https://listed.org/en/5#a",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed).collect()}
    assert got == {i: c[1:] for i, c in enumerate(CASES)}


def test_without_list_or_pages(spark, pages):
    nothing = pages.select("url").limit(0)
    assert {r.verdict for r in judge_urls(pages, nothing, rules=[]).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), pages.select("url")).collect() == []


def test_full_filter_changes_no_verdict(spark, monkeypatch):
    urls = spark.range(3000).select("id", F.concat(F.lit("http://h.org/"), "id").alias("url"))
    monkeypatch.setattr("tessera.llm.url_filter.MAX_BLOCKS", 2)
    rows = judge_urls(urls, urls.where("id % 3 = 0"), "id").collect()
    assert all((r.verdict == "block") == (r.id % 3 == 0) for r in rows)


def test_filter_size_is_bounded(spark):
    urls = spark.range(5000).select(F.col("id").cast("string").alias("url"))
    assert bloom_filter(urls, 16).count() == 16


def test_canonical_urls(spark):
    row = spark.range(1).select(canonical_url(F.lit("HTTPS://www.A.com/x//?b=2&utm_id=1&a=1#f")).alias("u")).first()
    assert row.u == "a.com/x?a=1&b=2"
    assert len(RULES) == 4
