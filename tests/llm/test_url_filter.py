"""The URL filter: rules and parts against plain Python, the model on hosts it has not seen."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from flowsentry.llm.url_examples import example_urls
from flowsentry.llm.url_filter import RULES, Rule, judge_urls, train_url_model


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(example_urls(), "url string, label int")


@pytest.fixture(scope="module")
def model(examples):
    return train_url_model(examples)


def plain_parts(url):
    at = (url or "").find("://")
    if at < 0:
        return "", ""
    rest = re.split("[?#]", url[at + 3 :], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def plain_rule(host, path, rules):
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.host + r.path), default=None)


# Addresses are made up for the test.
URLS = [
    None, "", "no scheme", "http://", "://x.net/", "HTTP://A.Example.NET/en/1?x=/de/", "http://example.net/en", "http://example.net/en/",
    "http://notexample.net/en/1", "http://b.example.com/de/5#top", "http://example.com/DE/5", "http://x.org/fr/", "http://org/fr/a",
    "http://net", "http://net/", "http://a.net?x=1", "http://a.net#/", "first http://b.org/fr/1 http://c.net/", "http://É.example.com/fr/é",
    "http://a.net:80/", "http://line\nbreak.net/a\nb", "http://casino-bonus.example.org/en/1", "http://" + "a.b/" * 5000,
]


def test_parts_rules_and_verdicts_match_plain_python(spark, model):
    rows = [(i, u) for i, u in enumerate(URLS)] + [(2, "no scheme")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash")).withColumn("rule", F.lit(1))
    got = judge_urls(pages, model).collect()
    assert len(got) == len(rows)
    for row in got:
        host, path = plain_parts(URLS[row.page_id])
        rule = plain_rule(host, path, RULES)
        assert (row.host, row.path) == (host, path)
        assert row.rule == (rule and rule.host + rule.path)
        assert row.verdict == (rule.verdict if rule else "block" if row.score >= 0.5 else "allow")


def test_without_rules_and_without_rows(spark, model):
    pages = spark.createDataFrame([(1, "http://free-casino.example.com/en/1"), (2, None)], "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, model, ()).collect()}[1] == (None, "block")
    assert judge_urls(pages.limit(0), model, (Rule("block", "com", "/"),)).count() == 0


def test_hosts_it_has_not_seen(spark):
    rows = [(zlib.crc32(re.search(r"//(?:www\.|blog\.|m\.)?([^.]*)", u)[1].encode()) % 4 == 0, u, label) for u, label in example_urls()]
    held = spark.createDataFrame([(label, u) for out, u, label in rows if out], "page_id long, url string")
    fitted = train_url_model(spark.createDataFrame([(u, label) for out, u, label in rows if not out], "url string, label int"))
    judged = judge_urls(held, fitted, ()).select((F.col("verdict") == "block").cast("long").alias("found"), "page_id").collect()
    assert sum(r.found == r.page_id for r in judged) / len(judged) > 0.7
