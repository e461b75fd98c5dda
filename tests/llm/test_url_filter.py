from tessera.llm.url_filter import filter_urls, page_links, resolve

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("bad.org", "", "block"), ("good.org", "", "allow")]


def verdicts(spark, rows, links=()):
    pages = spark.createDataFrame([(i, *r) if isinstance(r, tuple) else (i, r, None) for i, r in enumerate(rows)],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = page_links(pages).union(spark.createDataFrame(list(links), "url string, target string"))
    return [tuple(r)[1:] for r in filter_urls(pages, rules, found).orderBy("page_id").collect()]


def test_longest_rule_of_host_and_its_parents(spark):
    urls = ["http://EXAMPLE.com/en/1", "https://www.example.com/en/1?x=/es/", "http://a.b.example.com/en/", "http://xexample.com/en/",
            "http://a.net/es/#top", "http://a.net/ES/", "http://a.net?/es/", "http://example.com", None, "example.com/en/", "",
            "x://y://example.com/en/", "http://É.net/es/\n"]
    assert verdicts(spark, urls) == [
        ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.b.example.com", "/en/", "example.com/en/", "block"), ("xexample.com", "/en/", "com/", "allow"),
        ("a.net", "/es/", "net/es/", "block"), ("a.net", "/ES/", None, "allow"), ("a.net", "", None, "allow"),
        ("example.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("y:", "//example.com/en/", None, "allow"), ("É.net", "/es/\n", "net/es/", "block")]


def test_aliases_share_decisions(spark):
    canonical = lambda target: f'<html><head><LINK href="{target}" rel="canonical"></head>'
    refresh = lambda target: f"<meta http-equiv='refresh' content='0; url={target}'>"
    rows = [("http://a.org/1", canonical("http://b.org/1")), ("http://b.org/1#x", refresh("http://bad.org/")),
            ("http://c.org/", canonical("http://bad.org/2")), ("http://good.org/2", canonical("http://c.org/")),
            ("http://d.org/x/y", refresh("z")), ("http://e.org/", None), ("http://d.org/x/z", None), ("http://bad.org/2", None)]
    found = verdicts(spark, rows, [("http://d.org/x/z", "http://bad.org/9"), (None, "http://bad.org/"), ("http://e.org/", None)])
    assert [v[3] for v in found] == ["block", "block", "allow", "allow", "block", "allow", "block", "block"]


def test_every_page_once_when_rows_repeat(spark):
    assert len(verdicts(spark, ["http://a.com/"] * 5)) == 5
    assert verdicts(spark, []) == []


def test_references_are_decoded_and_resolved(spark):
    forms = {"/x?a=1&amp;b=2": "http://a.org/x?a=1&b=2", "./c": "http://a.org/d/c", "../c": "http://a.org/c", "?q=1": "http://a.org/d/e?q=1",
             "c&#x2F;f": "http://a.org/d/c/f", "//b.org/1": "http://b.org/1", "http://b.org/x/../1": "http://b.org/1",
             "/x?a=1&copy=2": "http://a.org/x?a=1&copy=2", "http://[": None}
    assert {f: resolve("http://a.org/d/e?old", f) for f in forms} == forms
    pages = [("http://a.org/d/e", '<link rel="canonical" href="/x?a=1&amp;b=2">'), ("http://a.org/x?a=1&b=2", None),
             ("http://a.org/d/f", '<link rel="canonical" href="../y">'), ("http://a.org/y", None),
             ("http://a.org/d/g", '<link rel="canonical" href="?q=1">'), ("http://a.org/d/g?q=1", None)]
    blocked = [(pages[i][0], "http://bad.org/") for i in (1, 3, 5)]
    assert [v[3] for v in verdicts(spark, pages, blocked)] == ["block"] * 6
