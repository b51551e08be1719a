"""URL rules against a plain scan of every rule for every URL."""

from __future__ import annotations

import re

from registrar.llm.url_filter import judge_urls
from tests.conftest import sf_dir

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("shop.test", "", "block"), ("a.b.c.test", "/x/y/dra", "block")]
ODD = [None, "", "no scheme", "http://", "http://NET/", "http://a.net", "http://a.net?x=/en/", "http://a.EXAMPLE.net/en/1",
       "http://example.net/en", "http://notexample.net/en/", "x://y://example.com/de/", "http://z.a.b.c.test/x/y/draft?q#f",
       "http://shop.test", "http://shop.test:80/", "http://.org/fr//", "http://org./fr/", "http://ÄB.org/fr/\n/z",
       "http://" + "a." * 3000 + "net/" + "d/" * 3000, "http:///fr/"]


def judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [(len(h + p), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, "allow", None))
    return host, path, best[2], best[1]


def check(pages, spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = sorted([(r.page_id, *judged(r.url)) for r in pages.select("page_id", "url").collect()], key=str)
    assert sorted(map(tuple, judge_urls(pages, rules).collect()), key=str) == want


def test_odd_urls(spark):
    rows = [(i, u, "x") for i, u in enumerate(ODD)] + [(None, "http://a.net/", "x"), (5, "http://a.net", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    check(pages, spark)
    check(pages.limit(0), spark)


def test_stored_urls(spark):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(f"{sf_dir(folder)}/pages.parquet"), spark)


def test_no_rules_leave_the_default(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, default="block").collect()] == [(1, "a.net", "/", None, "block")]
