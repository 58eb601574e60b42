"""A quality classifier for documents: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a
rule, a conjunction of thresholds on statistics. Logistic regression with an
L1 penalty keeps the few rules that matter, and the weighted rules become one
Spark column expression that scores any number of documents without Python.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.quality_rules import SYMBOLS, text_words
from flowsentry.llm.tables import id_remainder, labelled_sample, read_table, stored

# A condition is (statistic, "<=" or ">", threshold).
Condition = tuple[str, str, float]
STATISTICS = (
    "log_words", "word_chars", "distinct", "symbols", "bangs", "stops", "commas", "capitals", "digits", "line_words",
)
CAPITALS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


class RuleEnsemble(NamedTuple):
    """Weighted rules; the bias and the weights of the rules that hold add up to a logit."""

    bias: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]


def with_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept`` and the text statistics, all 0 for null texts and those without words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*kept, text.alias("_text"), text_words(F.col("text")).alias("_words"))
    rows = rows.select("*", F.size("_words").alias("_n"), F.char_length("_text").alias("_chars"))
    per_word = lambda characters: (F.col("_chars") - F.char_length(F.translate("_text", characters, ""))) / F.col("_n")
    statistics = {
        "log_words": F.log1p("_n"),
        "word_chars": F.col("_chars") / F.col("_n") - per_word(" \t\n\v\f\r"),
        "distinct": F.size(F.array_distinct("_words")) / F.pow("_n", F.lit(0.8)),
        "symbols": per_word(SYMBOLS), "bangs": per_word("!"), "stops": per_word(".?"), "commas": per_word(",;:"),
        "capitals": per_word(CAPITALS), "digits": per_word(DIGITS), "line_words": F.col("_n") / (per_word("\n") * F.col("_n") + 1),
    }
    return rows.select(*kept, *(F.when(F.col("_n") > 0, statistics[s]).otherwise(0.0).alias(s) for s in STATISTICS))


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root in the printed form of a tree ensemble, without repeats."""
    rules, path = {}, {}
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            path = path if "Predict" in line else {}
            continue
        depth = len(found[1])
        path = {d: c for d, c in path.items() if d < depth} | {depth: (STATISTICS[int(found[2])], found[3], float(found[4]))}
        rules[tuple(sorted(path.values()))] = None
    return list(rules)


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    return reduce(and_, (F.col(s) <= t if sign == "<=" else F.col(s) > t for s, sign, t in rule)).cast("double")


def fit_rules(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.003) -> RuleEnsemble:
    """Fit an ensemble to rows of statistics with a ``label`` of 0 or 1.

    With only one kind of label, or no rows, the ensemble has no rules and
    answers with that label, or one half.
    """
    kinds = {r.label for r in rows.select("label").distinct().collect()}
    if len(kinds) < 2:
        return RuleEnsemble({0: -20.0, 1: 20.0}[kinds.pop()] if kinds else 0.0, ())
    features = rows.select("label", *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird").fit(features)
    rules = tree_rules(forest.toDebugString)
    held = rows.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    weighted = [(float(w), rule) for w, rule in zip(lasso.coefficients, rules) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(weighted))


def rule_score(model: RuleEnsemble) -> Column:
    """The ensemble as an expression over the statistics: probability of label 1."""
    logit = sum((F.lit(w) * rule_column(rule) for w, rule in model.rules), F.lit(model.bias))
    return 1 / (1 + F.exp(-logit))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> RuleEnsemble:
    """Fit on at most ``per_class`` documents of each label."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    return fit_rules(stored(with_statistics(sample, "label").coalesce(1), "quality-sample"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    A quarter of the documents, fixed by their ids, is held out of training. Repeated
    rows are scored once each; an empty table gives an empty result.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = train_quality(docs, labels.filter(id_remainder("doc_id", 4) != 2))
    scored = with_statistics(docs, "doc_id").select("doc_id", rule_score(model).alias("score"))
    return scored.select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
