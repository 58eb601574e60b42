"""Which URLs to keep: rules for hosts and paths first, then a learned model.

The model is a logistic regression on hashed character n-grams of a URL's host
and path. It is fitted on a small table of labelled URLs, and its weights become
part of a column expression, so judging URLs takes one pass and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table
from flowsentry.llm.url_examples import example_urls

ALLOW, BLOCK = "allow", "block"
BUCKETS = 8192
GRAMS = (2, 3, 4, 5)


class Rule(NamedTuple):
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(BLOCK, "net", "/"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"),
)


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null and where ``://`` is missing.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    its A-Z in lower case; the path goes on to the next ``?`` or ``#``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def gram_buckets(host: Column, path: Column) -> Column:
    """Distinct hash buckets of the character n-grams of a host (marked at its ends) and of a path."""

    def grams(part: str, text: Column) -> list[Column]:
        # Each text is one lambda variable, so that it is built once for all its n-grams.
        return [
            F.flatten(F.transform(F.array(text), lambda whole: F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(whole) - (n - 1))),
                lambda at: F.pmod(F.xxhash64(F.lit(part), F.substring(whole, at, F.lit(n))), F.lit(BUCKETS)).cast("int"),
            )))
            for n in GRAMS
        ]

    return F.array_distinct(F.concat(*grams("host", F.concat(F.lit("."), host, F.lit("."))), *grams("path", path)))


class UrlModel(NamedTuple):
    """Weights of the n-gram buckets and the intercept of a fitted model."""

    weights: np.ndarray
    intercept: float

    def score(self, host: Column, path: Column) -> Column:
        """Probability that the URL is unwanted."""
        weights = F.lit(self.weights)
        # Every URL has a bucket, as even an empty part gives one n-gram.
        total = F.transform(F.array(gram_buckets(host, path)), lambda buckets: F.aggregate(
            buckets, F.lit(0.0), lambda total, bucket: total + F.element_at(weights, bucket + 1)
        ) / F.sqrt(F.size(buckets)))
        return 1 / (1 + F.exp(-(total[0] + self.intercept)))


def train_url_model(examples: DataFrame, penalty: float = 2e-5) -> UrlModel:
    """Fit the model on labelled URLs (``url``, ``label``: 1 for unwanted); rows with a null label are left out."""
    rows = examples.filter("label is not null").select(
        F.col("label").cast("double").alias("label"), gram_buckets(*url_parts("url")).cast("array<string>").alias("buckets")
    )
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(BUCKETS)], inputCol="buckets", outputCol="counts")
    # Few rows: one task keeps the many short passes of the optimizer quick.
    rows = vectors.transform(rows.coalesce(1)).cache()
    fit = LogisticRegression(featuresCol="features", regParam=penalty, standardization=False, maxIter=100)
    model = fit.fit(Normalizer(inputCol="counts", outputCol="features").transform(rows))
    rows.unpersist()
    return UrlModel(model.coefficients.toArray(), float(model.intercept))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``verdict, rule`` with ``rule`` like ``example.net/en/``; null if none fits.

    Rules become one expression, so they should number hundreds, not millions.
    Of rules of equal length, the one with the longer host wins, then the first.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    ranked = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host)))
    for rule in reversed(ranked):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, score, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, else
    ``block`` if the model gives the URL at least ``threshold``. Null URLs have an
    empty host and path, which the model judges like any other. Repeated
    rows stay repeated, other columns are ignored, an empty table gives no rows.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"), model.score(F.col("host"), F.col("path")).alias("score")
    )
    learned = F.when(F.col("score") >= threshold, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select("page_id", "host", "path", "found.rule", "score", F.coalesce("found.verdict", learned).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    examples = spark.createDataFrame(example_urls(), "url string, label int")
    return judge_urls(read_table(spark, data_dir, "pages"), train_url_model(examples))
