"""Verdicts on page addresses, against a loop over all rules."""

from __future__ import annotations

import re

from playmart.llm.url_rules import CRAWL_RULES, digest_array, judge_urls

URLS = [None, "", "no scheme", "http://", "http://COM/", "https://a.com", "https://a.com/x?q=://b.net/es/", "ftp://Example.com/en/a#b",
        "http://www.example.com/en/", "http://sub.www.example.com/en/x", "http://badexample.com/en/", "http://example.com/EN/",
        "http://x.net/es/1", "http://net/fr/", "http://x.net/fr", "http://x.net?/es/", "http://a..com/", "http://é.NET/es/ü\n", "://x.com/",
        "http://x.com:80/", "http://u@x.com/", "http://com./"] * 2


def plain(url: str | None) -> tuple[str, str, str | None, str]:
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest)[0][len(host):]
    fit = [(len(rule), rule, verdict) for verdict, rule in CRAWL_RULES
           if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_same_as_loop_over_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, CRAWL_RULES).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}
    assert {v[3] for v in got.values()} == {"allow", "block"}


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, [], otherwise="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judge_urls(pages.where("false"), CRAWL_RULES).count() == 0


def test_equal_digests_are_told_apart_by_the_stored_string(tmp_path, monkeypatch):
    import xxhash

    from playmart.llm.url_rules import DigestArray

    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda data: 7)
    (tmp_path / "rules").write_bytes(digest_array([("block", "a.com/"), ("allow", "b.com/")]))
    held = DigestArray(str(tmp_path / "rules"))
    assert [held.string(i) if i >= 0 else None for i in held.find(["b.com/", "a.com/", "c.com/"])] == ["b.com/", "a.com/", None]
