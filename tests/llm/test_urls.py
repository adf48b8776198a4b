from logsentry.llm import urls


def fitting(url, rules):
    """Host, path and the longest rule that fits, by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(-len(h + p), a != "block", h + p, a) for h, p, a in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, min(fits)[2] if fits else None, min(fits)[3] if fits else "allow"


def test_verdicts_equal_trying_every_rule(spark, sf001):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("a.org", "/x/y", "block"), ("b.org", "", "block"), ("b.org", "", "allow"), ("b.org", "", "allow")]
    seen = [None, "", "no scheme", "http://", "HTTP://A.B.Example.NET/en/1?x=/", "http://net", "http://net/", "http://x.net?/",
            "ftp://a.org/x/yz#f", "http://a.org/x/", "http://ba.org/x/y", "http://c.b.org", "a://b://c.net/\n/x", "http://b.org/" + "d/" * 300,
            "http://a.org/x/y/z", "http://a.org/x/y/z"]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("url")
    pages = pages.unionByName(spark.createDataFrame([(u,) for u in seen], "url string"))
    made = urls.apply_url_rules(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, action string"))
    rows = made.collect()
    assert len(rows) == pages.count()
    for row in rows:
        assert tuple(row)[1:] == fitting(row["url"], rules), row


def test_no_rules(spark):
    rules = spark.createDataFrame([], "host string, path string, action string")
    pages = spark.createDataFrame([("http://a.b/c", 1)], "url string, n int")
    assert tuple(urls.apply_url_rules(pages, rules, default="block").first()) == ("http://a.b/c", 1, "a.b", "/c", None, "block")


def test_clashing_names(spark):
    rules = spark.createDataFrame([("b", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([("http://a.b/c", 1, 2, 3)], "url string, best int, seen int, rule int")
    made = urls.apply_url_rules(pages, rules)
    assert made.columns == ["url", "best", "seen", "host", "path", "rule", "verdict"]
    assert tuple(made.first()) == ("http://a.b/c", 1, 2, "a.b", "/c", "b/", "block")
