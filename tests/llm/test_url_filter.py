"""URL verdicts against a rule-by-rule computation."""

from __future__ import annotations

from tripmart.llm.url_filter import RULE_SCHEMA, judge_urls

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "org", "/a/b"),
    ("block", "bad.org", None),
]
URLS = [
    None, "", "no scheme", "://", "http://", "http://COM/", "http://x.com", "http://x.com/?q", "https://example.com/en/1",
    "https://Www.Example.com/en/1#top", "http://a.example.com/en/", "http://a.example.com/en", "http://a.net/es/x?u=/en/",
    "http://notexample.com/en/x", "http://x.org/a/bc/d", "http://x.org/a/b", "http://x.org/a/c", "http://bad.org",
    "http://very.bad.org/x//y/", "http://example.com:80/en/", "a://b://c.com/", "http://\u00c9.com/\u00e9/",
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(h + (p or "")), len(h), a, h + (p or ""))
        for a, h, p in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p or "")
    ]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_every_kind_of_url(spark):
    pages = spark.createDataFrame(
        [(i if i else None, u, "x") for i, u in enumerate(URLS + URLS)], "page_id long, url string, host string"
    )
    got = judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    want = [(i if i else None, *expected(u)) for i, u in enumerate(URLS + URLS)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0), "block").first().verdict == "block"


def test_urls_with_very_many_folders_and_labels(spark):
    urls = ["http://x.org/a/b" + "/c" * 50_000, "http://" + "a." * 50_000 + "example.com/en/x", "http://y.net" + "/" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(i, *expected(u)) for i, u in enumerate(urls)]
