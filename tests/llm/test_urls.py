"""Address rules and the models behind them; all addresses are made up."""

from viewrank.llm.urls import Rule, filter_urls


def test_rules_and_models(spark):
    rows = [(i, f"https://good{i}.example.org/fr/{i}") for i in range(30)] + [(100 + i, f"http://bad-ads{i}.spam.net/x{i}") for i in range(30)]
    rows += [(200, "HTTP://X.Example.NET/en/a?b#c"), (201, "no address"), (202, None), (203, "a://org/fr"), (204, "a://b.org?x=/fr/"), (205, "x://good7.example.org/de/7"), (206, "x://bad-ads7.spam.com/x7")]
    found = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    assert {found[i]["verdict"] for i in range(30)} == {"allow"} and {found[100 + i]["rule"] for i in range(30)} == {"net/"}
    assert (found[200]["host"], found[200]["path"], found[200]["rule"], found[200]["verdict"]) == ("x.example.net", "/en/a", "example.net/en/", "allow")
    assert [(found[i]["host"], found[i]["path"]) for i in (201, 202, 204)] == [("", ""), ("", ""), ("b.org", "")]
    assert found[203]["rule"] is None
    assert (found[205]["verdict"], found[206]["verdict"]) == ("allow", "block")


def test_without_known_addresses(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (1, "http://a.b/c")], "page_id long, url string")
    assert [r["verdict"] for r in filter_urls(pages, (Rule("block", "net"),)).collect()] == ["allow", "allow"]
    assert filter_urls(pages.limit(0)).count() == 0
