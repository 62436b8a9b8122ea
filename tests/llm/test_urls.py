from churnwise.llm import url_trust


def test_rules_and_trust(spark):
    # Made-up pages: farm.com links to a blocked host, friend.com is linked from an allowed one.
    link = '<a href="//{}/x">'.format
    rows = [
        (1, "http://WWW.example.net/en/1?q", link("friend.com")),
        (2, "http://a.example.net/de/1", None),
        (3, "x://bad.net/", ""),
        (4, "http://farm.com", link("bad.net")),
        (5, "http://friend.com/a#b", ""),
        (6, None, "x"),
        (7, "no scheme", None),
        (8, "http://notnet/", None),
        (8, "http://notnet/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(pages).collect())
    assert found == [
        (1, "www.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "a.example.net", "/de/1", "net/", "block"),
        (3, "bad.net", "/", "net/", "block"),
        (4, "farm.com", "", None, "block"),
        (5, "friend.com", "/a", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "notnet", "/", None, "allow"),
        (8, "notnet", "/", None, "allow"),
    ]
    assert url_trust.judge(pages.limit(0)).count() == 0
