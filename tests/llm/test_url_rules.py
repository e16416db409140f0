"""Rules for pages against a plain look at every rule."""

import random
import re

import pytest

from tutorlake.llm import url_rules

#: Addresses made up for the test.
ODD = [None, "", "no address", "://", "http://", "http://net", "http://net/", "HTTP://Example.NET/en/?a#b", "x://a.b/c://d.e/",
       "http://net:80/", "http://a..net/x", "http://.net/", "http://a.net?/en/", "http://a.net#/en/", "http://ÉA.net/\n/en/"]


def plain(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    *_, rule, verdict = max(fitting, default=(None, "allow"))
    return host, path, rule, verdict


def made_up(n, seed):
    rnd = random.Random(seed)
    hosts = [".".join(rnd.choice(["a", "b", "net", "example"]) for _ in range(rnd.randint(1, 4))) for _ in range(n)]
    paths = ["/" + "/".join(rnd.choice(["en", "de", "x"]) for _ in range(rnd.randint(0, 3))) for _ in range(n)]
    return list(zip(hosts, paths))


@pytest.mark.parametrize("most", [url_rules.FILTER_BITS, 0])
def test_the_longest_fitting_rule_decides(spark, monkeypatch, most):
    monkeypatch.setattr(url_rules, "FILTER_BITS", most)
    listed = dict.fromkeys(made_up(150, 1))
    rules = url_rules.CRAWL_RULES + [(h, p, "block" if len(h) % 2 else "allow") for h, p in listed]
    rules = list({(h, p): (h, p, v) for h, p, v in rules}.values())
    urls = ODD + [f"http://{h}{p}?{i}" for i, (h, p) in enumerate(made_up(2000, 2))]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    out = url_rules.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == {
        i: plain(u, rules) for i, u in enumerate(urls)}


def test_a_cascade_is_exact_for_every_key(spark):
    def keys(which):
        return spark.createDataFrame([(f"key {i}",) for i in which], "key string")

    every = keys(range(5000)).union(keys(range(100)))
    cascade = url_rules.Cascade(keys(range(0, 5000, 9)), every, 556, 20)
    assert len(cascade.filters) > 2
    found = every.distinct().where(cascade.has(every.key)).collect()
    assert {r.key for r in found} == {f"key {i}" for i in range(0, 5000, 9)}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([(None, "/", "block"), ("net", "/", None)], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://net/")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judged(pages, rules).collect()] == [(1, "http://net/", "net", "/", None, "allow")]
    assert url_rules.judged(pages.limit(0), rules).count() == 0
