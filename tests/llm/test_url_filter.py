"""URL rules by worked cases and the classifier on addresses made up for the test."""

import random

from salesmart.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}
PAGES = "page_id long, url string, host int"


def labelled(spark, seed=1):
    rng = random.Random(seed)
    rows = []
    for word, blocked in (("casino", 1), ("garden", 0), ("pills", 1), ("library", 0)):
        for _ in range(15):
            rows.append((f"https://{word}{rng.randrange(99)}.test.org/{rng.choice('abc')}/{rng.randrange(999)}", blocked))
    return spark.createDataFrame([*rows, rows[0], (None, 0), ("http://x.org", None)], "url string, blocked int")


def test_worked_cases(spark):
    cases = [
        ("https://WWW.Example.com/en/x?q#f", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("https://a.example.com/En/", "a.example.com", "/En/", "com/", "allow"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://b.net/fr/a://c", "b.net", "/fr/a://c", "net/fr/", "block"),
        ("//casino.com/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("x://casino7.test.org?a/b", "casino7.test.org", "", None, "block"),
        ("x://garden7.test.org/b/12#z", "garden7.test.org", "/b/12", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], 5) for i, c in enumerate(cases)], PAGES)
    got = {r.page_id: r for r in url_filter.judge_pages(pages, RULES, labelled(spark)).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_no_rules_no_labels_no_pages(spark):
    pages = spark.createDataFrame([(None, "http://casino.org/", 1), (None, "http://casino.org/", 1)], PAGES)
    none = labelled(spark).limit(0)
    assert [r.verdict for r in url_filter.judge_pages(pages, {}, none).collect()] == ["allow"] * 2
    assert url_filter.judge_pages(pages.limit(0), RULES, none).collect() == []
