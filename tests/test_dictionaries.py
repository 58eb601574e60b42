"""Dictionaries: ranking rule, extra bucket, distributed ranking, and indexes by join."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsentry.operators import dictionaries as dicts
from flowsentry.operators import encoding as enc
from flowsentry.plans import training


def test_ranking_rule_and_extra_bucket(spark):
    values = ["b", "b", "a", "a", "c", "c", "c", None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    table = dicts.fit_dictionaries(df, ["x"])
    got = {r["value"]: (r["idx"], r["n"]) for r in table.collect()}
    assert got == {"c": (0, 3), "a": (1, 2), "b": (2, 2)}
    probe = spark.createDataFrame([(None,), ("zz",), ("a",)], "x string")
    applied = {r["x"]: r["x_idx"] for r in dicts.apply_dictionaries(probe, table, ["x"]).collect()}
    assert applied == {None: 3.0, "zz": 3.0, "a": 1.0}


def test_distributed_rank_equals_window_rank(spark):
    rows = [(f"c{i % 3}", f"v{j}", (j * 7919) % 13) for i in range(3) for j in range(400)]
    counts = spark.createDataFrame(rows, "column_name string, value string, n bigint")
    ranked = dicts.rank_within_column(counts, partitions=11)
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    expect = counts.select("column_name", "value", (F.row_number().over(w) - 1).alias("idx"))
    assert sorted(ranked.select("column_name", "value", "idx").collect()) == sorted(expect.collect())


def test_dictionary_indexes_have_no_gaps(spark, sf001):
    rows = training.training_rows(spark, sf001, enc.ALL_CATEGORICAL, 0.65)
    table = enc.fitted_dictionaries(rows, enc.ALL_CATEGORICAL)
    stats = table.groupBy("column_name").agg(
        F.count("*").alias("size"), F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.countDistinct("idx").alias("k")
    ).collect()
    assert len(stats) == 49
    for r in stats:
        assert r["lo"] == 0 and r["hi"] == r["size"] - 1 and r["k"] == r["size"], r["column_name"]


@pytest.mark.parametrize("top", [dicts.TOP_VALUES, 3])
@pytest.mark.parametrize("encoding", enc.ENCODINGS)
def test_joined_indexes_equal_string_indexer(spark, sf0001, monkeypatch, encoding, top):
    """Whether or not a dictionary is broadcast whole, indexes are those of MLlib's own indexer."""
    monkeypatch.setattr(dicts, "TOP_VALUES", top)
    rows = training.training_rows(spark, sf0001, encoding, None).persist()
    cats = enc.categorical_features(encoding)[:6]
    names = [f"{c}__idx" for c in cats]
    indexer = StringIndexer(inputCols=cats, outputCols=names, handleInvalid="keep").fit(rows.filter("part = 'train'"))
    joined = dicts.apply_dictionaries(rows, enc.fitted_dictionaries(rows, encoding), cats, "__idx")
    assert sorted(joined.select("flow_id", *names).collect()) == sorted(indexer.transform(rows).select("flow_id", *names).collect())
    rows.unpersist()


def test_long_dictionaries_share_their_shuffles(spark, monkeypatch):
    """Repeated rows, NULLs and unseen values keep their indexes, and more long dictionaries don't mean more shuffles."""
    monkeypatch.setattr(dicts, "TOP_VALUES", 3)
    names = [f"x{i}" for i in range(6)]
    seen = spark.createDataFrame([[f"v{(k * (i + 1)) % 11}" for i in range(6)] for k in range(40)], names)
    table = dicts.fit_dictionaries(seen, names)
    index = {(r["column_name"], r["value"]): float(r["idx"]) for r in table.collect()}
    rows = [[f"v{k}" if (k + i) % 4 else None for i in range(6)] for k in range(14)] * 2 + [[None, "v1"] + [None] * 4, ["v1"] + [None] * 5]
    probe = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))
    applied = dicts.apply_dictionaries(probe, table, names)
    expected = sorted([index.get((c, v), 11.0) for c, v in zip(names, row)] for row in rows)
    assert sorted([r[f"{c}_idx"] for c in names] for r in applied.collect()) == expected

    def shuffles(columns: list[str]) -> int:
        plan = dicts.apply_dictionaries(probe, table, columns)._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange hashpartitioning")

    assert shuffles(names) == shuffles(names[:2])


def test_streams_get_the_same_indexes(spark, tmp_path, monkeypatch):
    """A stream joins long dictionaries in its own way, with the same result as a table."""
    monkeypatch.setattr(dicts, "TOP_VALUES", 3)
    rows = spark.createDataFrame([(f"v{k % 9}", None if k % 5 == 0 else f"w{k % 7}") for k in range(40)], "x string, y string")
    rows.write.parquet(f"{tmp_path}/in")
    table = dicts.fit_dictionaries(rows.filter("x != 'v4'"), ["x", "y"])
    stream = dicts.apply_dictionaries(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in"), table, ["x", "y"])
    query = stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start(f"{tmp_path}/out", "parquet")
    query.awaitTermination()

    def texts(df) -> list[str]:
        return sorted(map(str, df.collect()))

    assert texts(spark.read.parquet(f"{tmp_path}/out")) == texts(dicts.apply_dictionaries(rows, table, ["x", "y"]))
