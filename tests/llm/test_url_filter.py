"""URL parts and rules against plain code, and the character model on URLs made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from statistics import mean, pstdev

from rfmlens.llm import url_filter

ODD = [None, "", "no scheme/x", "http://", "HTTP://A.Example.COM/en/x?y#z", "x://y://z/p", "https://example.com/en/", "https://www.example.com/en/a",
       "https://notexample.com/en/", "http://a.net?x=/es/", "http://a.net/es/1", "http://com/x", "http://a.com", "http://É.net/fr/#"]


def plain(url):
    after = url.partition("://")[2] if url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", after).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in url_filter.RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best and best[0]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(ODD)], "page_id long, url string, host string")
    for row, url in zip(url_filter.judge_urls(pages).orderBy("page_id").collect(), ODD, strict=True):
        host, path, rule, verdict = plain(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or row.verdict) and row.verdict in ("allow", "block")


def test_model_judges_urls_without_a_rule(spark):
    pick = random.Random(4)
    kinds = {"allow": ["science", "library", "history"], "block": ["casino", "jackpot", "pokies"]}
    end = {"allow": "good", "block": "bad"}
    name = lambda k: "-".join(pick.choices(kinds[k], k=2)) + str(pick.randint(1, 99))
    urls = [(k, f"http://{name(k)}.{end[k]}/{pick.choice(kinds[k])}") for k in kinds for _ in range(100)]
    fresh = [(k, f"http://{name(k)}.org/{pick.choice(kinds[k])}") for k in kinds for _ in range(50)]
    pages = spark.createDataFrame(urls + fresh, "want string, url string")
    got = url_filter.judge_urls(pages, [("allow", "good", "/"), ("block", "bad", "/")])
    assert got.where("rule is null").count() == 100 and got.where("want <> verdict").count() <= 2


def test_model_reads_the_query(spark):
    kinds = {"allow": ("good", "science"), "block": ("bad", "casino")}
    urls = [(k, f"http://a.{end}/?{word}={i}") for k, (end, word) in kinds.items() for i in range(50)]
    fresh = [(k, f"http://a.org/?{word}={i}") for k, (_, word) in kinds.items() for i in range(50)]
    got = url_filter.judge_urls(spark.createDataFrame(urls + fresh, "want string, url string"), [("allow", "good", "/"), ("block", "bad", "/")])
    assert got.where("want <> verdict").count() == 0


def plain_ratios(urls, learned):
    """The mean log-likelihood ratio per character, with a count for every sequence."""
    seen = {k: Counter(u[i - n:i] for u in own for i in range(1, len(u) + 1) for n in range(1, min(i, 4) + 1)) for k, own in learned.items()}

    def log(kind, text):
        p = (seen[kind][text[-1]] + 1) / (sum(map(len, learned[kind])) + 256)
        for n in range(2, len(text) + 1):
            p = (seen[kind][text[-n:]] + 4 * p) / (seen[kind][text[-n:-1]] + 4)
        return math.log(p)

    return [mean(log("allow", u[max(0, i - 4):i]) - log("block", u[max(0, i - 4):i]) for i in range(1, len(u) + 1)) for u in urls]


def test_verdicts_equal_a_model_with_a_count_for_every_sequence(spark):
    pick = random.Random(6)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    name = lambda k: "".join(pick.choices(letters[100 * k:100 * k + 200], k=30))
    learned = {"allow": [f"http://a.good/{name(0)}" for _ in range(1500)], "block": [f"http://a.bad/{name(1)}" for _ in range(1500)]}
    fresh = [f"http://a.org/{name(i % 2)}" for i in range(600)]
    a, b = (plain_ratios(own, learned) for own in learned.values())
    limit = mean(b) + (mean(a) - mean(b)) * pstdev(b) / (pstdev(a) + pstdev(b))
    want = {u: "allow" if r >= limit else "block" for u, r in zip(fresh, plain_ratios(fresh, learned))}
    pages = spark.createDataFrame([(u,) for u in [*learned["allow"], *learned["block"], *fresh]], "url string")
    got = url_filter.judge_urls(pages, [("allow", "good", "/"), ("block", "bad", "/")]).where("rule is null").collect()
    assert {r.url: r.verdict for r in got} == want


def test_no_rows_and_one_sided_rules(spark):
    pages = spark.createDataFrame([("http://a.org/x",), ("http://a.com/x",)], "url string")
    assert url_filter.judge_urls(pages.where("false")).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages).collect()} == {"allow"}
