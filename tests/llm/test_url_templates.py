"""Url filters against plain Python for the rules, and by example for the templates. All hosts are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from coldrank.llm import url_templates
from coldrank.session import ship_package

RULES = url_templates.SHOP_RULES
ODD = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/de/1?q=/en/#x", "http://example.com", "http://example.com?de/", "http://notexample.com/de/1",
    "x://example.com/de", "x://example.com/de/", "x://a.b.example.net/en/ä b", "x://example.net/EN/", "x://net/", "x://net", "x://fr.org/fr/1://y",
    "x://example.com:80/de/", "x://Ä.org/fr/", "x://org/fr/#", "http://a.net/" + "y/" * 3000, "x://a.net/en\n/1",
]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def fitting(host, path):
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return max(fits, key=len, default=None)


def test_rules_equal_plain_python(spark):
    ship_package(spark)
    rows = [(i, url, "clash") for i, url in enumerate(ODD + ODD)]
    got = url_templates.judge(spark.createDataFrame(rows, "page_id int, url string, verdict string"), RULES).collect()
    want = {i: (*split(url), fitting(*split(url))) for i, url, _ in rows}
    assert len(got) == len(rows) and {r.page_id: (r.host, r.path, r.rule) for r in got} == want
    assert all(r.verdict == RULES.get(r.rule, "allow") for r in got)
    assert url_templates.judge(spark.createDataFrame([], "url string"), RULES).count() == 0


def test_templates_carry_labels_to_other_urls(spark):
    """Numbers become a wildcard; a branch that was blocked by hand rejects its other urls, and no others."""
    ship_package(spark)
    rows = [(f"http://shop/{part}/{i}", blocked if i % 2 else None)
            for part, blocked in (("win", True), ("pills", True), ("news", False), ("new", None)) for i in range(600)]
    rows += [(f"http://other/win/{i}", None) for i in range(50)]
    table = spark.createDataFrame(rows, "url string, known boolean")
    got = url_templates.judge(table, {}, F.col("known")).collect()
    assert {(r.host, r.path.split("/")[1], r.template, r.verdict) for r in got} == {
        ("shop", "win", "/pills|win/*", "block"), ("shop", "pills", "/pills|win/*", "block"), ("shop", "news", "/news/*", "allow"),
        ("shop", "new", "/new/*", "allow"), ("other", "win", "/win/*", "allow"),
    }


def test_few_labels_reject_nothing(spark):
    ship_package(spark)
    table = spark.createDataFrame([(f"http://shop/a/{i}", True if i < 5 else None) for i in range(90)], "url string, known boolean")
    assert {r.verdict for r in url_templates.judge(table, {}, F.col("known")).collect()} == {"allow"}
