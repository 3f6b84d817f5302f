"""Rules, aliases and precedence on made-up urls."""

from __future__ import annotations

from careflow.llm.url_filter import same_page_links, url_verdicts


def test_rules_and_aliases(spark):
    rows = [
        (1, "http://A.example.ORG/es/5", None, "a.example.org", "/es/5", "example.org/es/", "block"),
        (2, "http://example.org/en/17?x", "", "example.org", "/en/17", "example.org/en/1", "block"),
        (3, "http://example.org/en/27", "", "example.org", "/en/27", "org/", "allow"),
        (4, "http://notexample.org", "", "notexample.org", "", None, "allow"),
        (5, "http://x.com/de/1#f", "", "x.com", "/de/1", "com/de/", "block"),
        (6, None, "", "", "", None, "allow"), (7, "x.com/de/1", "", "", "", None, "allow"),
        (8, "http://mirror.net/9", '<LINK href="http://x.com/de/1" rel="canonical">', "mirror.net", "/9", None, "block"),  # alias of a blocked page
        (9, "http://hop.net/", '<meta http-equiv="refresh" content="0; url=http://mirror.net/9">', "hop.net", "/", None, "block"),
        (10, "http://www.hop.net?utm_source=a", "", "www.hop.net", "", None, "block"),  # same canonical form as page 9
        (11, "http://both.net/a", '<link rel=canonical href=http://x.com/de/2>', "both.net", "/a", None, "allow"),
        (12, "http://x.com/fr/2", '<link rel=canonical href=http://both.net/a>', "x.com", "/fr/2", "com/fr/", "allow"),  # an allowed alias wins
        (13, "http://free.net/de/1", "", "free.net", "/de/1", None, "allow"),
        (13, "http://free.net/de/1", "", "free.net", "/de/1", None, "allow"),
    ]
    df = spark.createDataFrame([(*r[:3], "x") for r in rows], "page_id long, url string, html string, host string").repartition(3)
    got = sorted((tuple(r) for r in url_verdicts(df).collect()), key=str)
    assert got == sorted(((r[0], *r[3:]) for r in rows), key=str)
    assert url_verdicts(df.limit(0)).count() == 0


def test_links_of_every_form(spark):
    refresh = lambda x: f'<meta http-equiv="refresh" content="{x}">'
    canonical = lambda x: f'<link rel="canonical" href="{x}">'
    cases = [
        (canonical("//b.net/x"), "http://b.net/x"), (canonical("x.html"), "http://a.net/d/x.html"), (canonical("../x/./y"), "http://a.net/x/y"),
        (canonical("../../.."), "http://a.net/"), (canonical("/x"), "http://a.net/x"), (canonical("?x=1&amp;y=2"), "http://a.net/d/p?x=1&y=2"),
        (canonical("http://b.net/?x=1&y=2&copy=3&#38;z&#x3D;&eacute;&amp;lt;"), "http://b.net/?x=1&y=2&copy=3&z=é&lt;"),
        (canonical("go?to=http://c.net/"), "http://a.net/d/go?to=http://c.net/"), (canonical("mailto:a@b.net?x://"), None), (canonical(""), None),
        ("<link rel=canonical href='http://b.net/a\"b'>", 'http://b.net/a"b'), (canonical("/&#1114112;&#xD800;&#0;&#99999999999;"), "http://a.net/\ufffd\ufffd\ufffd\ufffd"),
        (refresh("0; url='http://b.net/x'"), "http://b.net/x"), (refresh("0;URL=http://b.net/?x=1&amp;y=2;z"), "http://b.net/?x=1&y=2;z"),
        (refresh("3; url=&quot;next&quot;"), "http://a.net/d/next"), (refresh("3"), None), (refresh("1, /x"), "http://a.net/x"),
        ("<meta http-equiv=refresh content=0;url=/x>", "http://a.net/x"),
    ]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        pages = spark.createDataFrame([(f"http://a.net/d/p?{i}", html) for i, (html, _) in enumerate(cases)], "url string, html string")
        links = [(r.left, r.right) for r in same_page_links(pages).collect()]
        got = {i: [b for a, b in links if a == f"http://a.net/d/p?{i}" and not b.startswith("https:")] for i in range(len(cases))}
        assert got == {i: [want] * (want is not None) for i, (_, want) in enumerate(cases)}
    spark.conf.unset("spark.sql.ansi.enabled")


def test_block_reaches_the_page_that_a_link_names_in_another_form(spark):
    rows = [(1, "http://x.com/de/1", '<link rel="canonical" href="http://b.net/x/">'), (2, "https://b.net/x", ""), (3, "https://b.net/y", "")]
    assert {r.page_id: r.verdict for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {1: "block", 2: "block", 3: "allow"}
