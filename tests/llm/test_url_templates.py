"""URL filters: parts and rules against brute force, trees on made-up sites with known good and bad sections."""

import re

import pytest

from sylva.llm import url_templates as ut

URLS = [None, "", "no scheme/a", "http://", "HTTP://WWW.Example.COM/en/1", "https://example.com", "https://example.com?a=/en/",
        "https://a.net/es/1#x", "https://net/es/", "https://internet/es/1", "x://y://z/p", "https://É.example.com/EN/1",
        "https://example.com/en/?q=://b.net/fr/", "https://m.example.com/en/é/", "a\n://b.net/fr/\n1", "https://a.org/*/|/x"]


def brute_parts(url):
    if not url or "://" not in url:
        return "", ""
    host, rest = re.match(r"([^/?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest)[0]


def brute_rule(host, path):
    fit = [r for r in ut.RULES for d, _, p in [r.partition("/")]
           if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return max(fit, key=len, default=None)


def test_parts_and_rules_equal_brute_force(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(4, URLS[4], "x"), (None, URLS[7], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, template string")
    labels = spark.createDataFrame([(4, True), (4, None), (99, False)], "page_id long, good boolean")
    found = ut.judge_urls(pages, labels, ut.RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        url = URLS[7 if r.page_id is None else r.page_id]
        assert (r.host, r.path) == brute_parts(url)
        assert r.rule == brute_rule(r.host, r.path)
        assert r.verdict == ut.RULES.get(r.rule, "allow")


@pytest.fixture(scope="module")
def site(spark):
    """Section `spam` is bad, `news` and `blog` are good, each with numbered pages; a second host has few pages."""
    rows = [(i, f"https://site.org/{('news', 'blog', 'spam')[i % 3]}/{i}/view", i % 3 != 2 if i % 2 else None)
            for i in range(600)]
    rows += [(1000 + i, f"https://small.org/{i}", None) for i in range(5)]
    return spark.createDataFrame(rows, "page_id long, url string, good boolean")


def test_bad_section_is_rejected(site):
    found = ut.judge_urls(site, site.select("page_id", "good"), {}).collect()
    assert {(r.template, r.verdict) for r in found} == {
        ("site.org/blog|news/*/view", "allow"), ("site.org/spam/*/view", "block"), ("small.org", "allow")}
    assert all((r.verdict == "block") == ("/spam/" in r.path) for r in found)


def test_purity_is_smoothed(site):
    found = {r.template: r.purity for r in ut.judge_urls(site, site.select("page_id", "good"), {}).collect()}
    host = (200 + 10 * 2 / 3) / (300 + 10)
    assert found["site.org/spam/*/view"] == pytest.approx((0 + 10 * host) / (100 + 10))
    assert found["small.org"] == pytest.approx(2 / 3)


def test_empty_tables(site):
    labels = site.select("page_id", "good")
    assert ut.judge_urls(site.limit(0), labels, ut.RULES).count() == 0
    assert ut.judge_urls(site, labels.limit(0), {}).where("verdict = 'block'").count() == 0
