"""URL rules and the character language models against a plain computation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from dealbook.llm.urls import judge

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_hosts_paths_and_rules(spark):
    urls = [(1, "http://A.Example.ORG/es/x?q#f"), (2, "https://example.org/en"), (3, "x://a.com/de/1"),
            (4, "http://xexample.org/es/"), (5, "http://b.org"), (6, "no scheme/org/"), (7, None), (8, ""),
            (9, "http://É.org?x://y/"), (10, "http://a.com/DE/"), (11, "a\n://h.org/p\nq"), (2, "https://example.org/en")]
    pages = spark.createDataFrame([(*u, "extra") for u in urls], "page_id bigint, url string, host string")
    got = {(r.page_id, r.host, r.path, r.rule) for r in judge(pages, RULES).collect()}
    assert got == {
        (1, "a.example.org", "/es/x", "example.org/es/"), (2, "example.org", "/en", "org/"),
        (3, "a.com", "/de/1", "com/de/"), (4, "xexample.org", "/es/", "org/"), (5, "b.org", "", None),
        (6, "", "", None), (7, "", "", None), (8, "", "", None), (9, "É.org", "", None),
        (10, "a.com", "/DE/", None), (11, "h.org", "/p\nq", "org/")}
    assert judge(pages, RULES).count() == len(urls)
    verdicts = {r.page_id: (r.verdict, r.ratio) for r in judge(pages, RULES).collect()}
    assert [verdicts[i][0] for i in (1, 2, 3)] == ["block", "allow", "block"]
    assert verdicts[7] == ("allow", None) and verdicts[8] == ("allow", None)


def plain_ratio(url, labelled, order=4):
    def model(urls):
        following = defaultdict(Counter)
        for u in urls:
            u = "\n" * order + u
            for i in range(order, len(u)):
                for size in range(order + 1):
                    following[u[i - size:i]][u[i]] += 1
        return following

    def probability(following, context, char):
        p = 1 / 256
        for size in range(order + 1):
            seen = following.get(context[order - size:])
            if seen:
                p = (seen[char] + len(seen) * p) / (seen.total() + len(seen))
        return p
    good, bad = (model([u for u, a in labelled if a == side]) for side in (True, False))
    padded = "\n" * order + url
    return sum(math.log(probability(good, padded[i - order:i], padded[i])
                        / probability(bad, padded[i - order:i], padded[i]))
               for i in range(order, len(padded))) / len(url)


def test_ratio_and_verdict_of_unruled_urls(spark):
    rng = random.Random(3)
    def url(top, words):
        return f"http://{rng.choice(words)}{rng.choice(words)}.{top}/{rng.choice(words)}"
    nice, spam = ["garden", "school", "library"], ["casino", "pills", "xxx"]
    good, bad = [url("org", nice) for _ in range(40)], [url("com", spam).replace(".com/", ".com/de/") for _ in range(40)]
    tests = [(url("net", nice), "allow") for _ in range(30)] + [(url("net", spam), "block") for _ in range(30)]
    rows = [(i, u) for i, u in enumerate(good + bad + [u for u, _ in tests])]
    got = {r.page_id: r for r in judge(spark.createDataFrame(rows, "page_id bigint, url string"), RULES).collect()}
    labelled = [(u, True) for u in good] + [(u, False) for u in bad]
    for i, (u, verdict) in enumerate(tests, start=80):
        assert got[i].verdict == verdict
        assert math.isclose(got[i].ratio, plain_ratio(u, labelled), rel_tol=1e-9, abs_tol=1e-9)


def test_long_url(spark):
    long = "http://a.org/" + "abcé\U0001f600" * 200_000
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://a.com/de/"), (3, long.replace("org", "net"))],
                                  "page_id bigint, url string")
    assert {r.page_id: r.ratio is not None for r in judge(pages, RULES).collect()} == {1: True, 2: True, 3: True}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "page_id bigint, url string"), RULES).collect() == []
