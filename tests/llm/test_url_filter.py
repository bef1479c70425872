"""URL verdicts, rules first and then aliases, on pages made up for the test."""

from __future__ import annotations

from declinewatch.llm.url_filter import judge_pages

LINK = '<html><LINK href="{}" rel="canonical"></html>'


def test_rules_and_aliases(spark):
    rows = [
        (1, "https://A.Example.org/en/12?x#y", None, "example.org/en/1", "block"),
        (2, "https://example.org/en/2", "", "org/", "allow"),
        (3, "http://badexample.org/en/1", None, "org/", "allow"),
        (4, "http://x.com/de/", None, "com/de/", "block"),
        (5, None, None, None, "allow"),
        (6, "no address", None, None, "allow"),
        (7, "http://org", None, None, "allow"),
        (8, "http://one.net/a", LINK.format("http://x.com/de/z"), None, "block"),
        (9, "http://two.net/b", LINK.format("//www.one.net/a/"), None, "block"),
        (10, "http://three.net/c", LINK.format("http://x.com/fr/"), None, "allow"),
        (11, "http://x.com/de/q", LINK.format("http://three.net/c"), "com/de/", "block"),
        (12, "http://x.com/fr/?a", None, "com/fr/", "allow"),
        (13, "https://www.two.net/b.html#z", None, None, "block"),
        (14, "http://four.net/d", None, None, "allow"),
        (15, "http://x.com/de/z", None, "com/de/", "block"),
        (15, "http://x.com/de/z", None, "com/de/", "block"),
    ]
    pages = spark.createDataFrame([(*r[:3], 1) for r in rows], "page_id long, url string, html string, host int")
    got = sorted(judge_pages(pages).collect())
    assert [(r.page_id, r.rule, r.verdict) for r in got] == [(r[0], r[3], r[4]) for r in rows]
    assert (got[0].host, got[0].path, got[6].host, got[6].path) == ("a.example.org", "/en/12", "org", "")
    assert judge_pages(pages.where("false")).count() == 0


def test_links_lead_to_blocked_addresses_that_are_no_pages(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://a.net/x", LINK.format("http://x.com/de/gone"), "block"),
        # Two links: either may lead to a blocked address.
        (2, "http://b.net/x", LINK.format("http://c.net/y") + refresh.format("http://x.com/de/gone"), "block"),
        (3, "http://c.net/y", None, "block"),
        # Links relative to the page's folder, its host and the page itself.
        (4, "http://d.net/f/x", LINK.format("y"), "block"),
        (5, "http://d.net/f/y", LINK.format("/z"), "block"),
        (6, "http://d.net/z", LINK.format("http://x.com/de/"), "block"),
        (7, "http://d.net/f/v", LINK.format("?print=1"), "allow"),
        # An allowed address outweighs a blocked one.
        (8, "http://e.net/x", LINK.format("http://x.com/de/a") + refresh.format("http://x.com/fr/a"), "allow"),
        (9, "http://f.net/x", LINK.format("mailto:someone"), "allow"),
        (10, None, LINK.format("http://x.com/de/a"), "allow"),
        (11, "http://g.net/x", "long " * 100_000 + LINK.format("http://x.com/de/gone"), "block"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_pages(pages).collect()} == {r[0]: r[3] for r in rows}
