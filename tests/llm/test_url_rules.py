"""Each URL gets the rule that trying all of them would give."""

from __future__ import annotations

import itertools

from deskpulse.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/es/a", "allow"), ("net", "", "block"), ("a.net", "/e", "allow"), ("org", "/x/", "block"), ("org", "/x/", "allow"),
         (None, "/", "block"), ("org", None, "block"), ("example.com", "/en/\U0001F600", "allow")]
SCHEMA = "host string, path string, verdict string"


def slow_verdict(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in sorted((r for r in RULES if None not in r), key=lambda r: r[2], reverse=True)
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fitting:
        return host, path, None, "allow"
    longest = max(f[:2] for f in fitting)
    _, _, rule, verdict = [f for f in fitting if f[:2] == longest][-1]
    return host, path, rule, verdict


def test_all_combinations(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "xexample.com", "net", "a.net", "b.a.net", "org", "a.org", "", "com.", ".com"]
    paths = ["", "/", "/en", "/en/", "/en/x?y=/es/", "/es/", "/es/a", "/es/ab#c", "/es/b", "/x/1", "?q", "#/en/", "/en/\U0001F600/z", "/en/\uffee", "/e\n/"]
    urls = [f"{scheme}://{h}{p}" for scheme, h, p in itertools.product(["http"], hosts, paths)] + [None, "", "mailto:x", "://com/", "a://b://com/"] * 2
    pages = spark.createDataFrame([(i, u, "theirs", None) for i, u in enumerate(urls)], "page_id long, url string, rule string, domain string")
    rows = judge_urls(pages, "url", spark.createDataFrame(RULES, SCHEMA)).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == slow_verdict(row.url), row.url


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, SCHEMA)
    assert judge_urls(pages.limit(0), "url", rules).collect() == []
    assert [(r.rule, r.verdict) for r in judge_urls(pages, "url", rules.limit(0), "block").collect()] == [(None, "block")]
