"""Value-to-index dictionaries of categorical columns, kept as a table.

A dictionary ranks a column's non-NULL values by count (descending), ties
by value (ascending, byte order), giving indexes 0, 1, ...; NULL is not
counted. Applying it, NULL and unseen values both get the dictionary size
(the extra bucket). The table ``(column_name, value, idx, n)`` is fitted with
distributed aggregations and applied with joins; it never passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import fresh_dir

# Most values of one dictionary that are sent to every task.
TOP_VALUES = 50_000


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n)`` for every non-NULL value of the columns.

    One unpivot and one aggregation (map-side combined), whatever the
    number of columns.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.*")
    return pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def rank_within_column(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``idx``: the 0-based position of each value in its column's order.

    The counts are sorted in slices by range of (column, count desc, value) and
    written once, each with its place in its slice. What turns places into
    positions is one number for each column of a slice, so no column's values
    ever need to meet in a single task.
    """
    spark = counts.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("column_name"), F.desc("n"), F.asc("value")]
    path = fresh_dir(spark, "ranked")
    # The id counts the rows of a sorted slice, from the slice's number in the upper bits.
    sliced = counts.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    sliced.write.parquet(path)
    stored = spark.read.schema(sliced.schema).parquet(path).withColumn("_slice", F.shiftright("_place", 33))
    sizes = stored.groupBy("_slice", "column_name").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    before = Window.partitionBy("column_name").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", "column_name", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return stored.join(F.broadcast(offsets), ["_slice", "column_name"]).select(
        "column_name", "value", (F.col("_offset") + F.col("_place")).cast("int").alias("idx"), "n"
    )


def fit_dictionaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionaries of ``columns`` fitted on ``df``: ``(column_name, value, idx, n)``.

    They are written once to the shared work folder, a folder for each column,
    as every column's join reads its own.
    """
    return rank_counts(value_counts(df, columns))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Dictionaries from ``(column_name, value, n)``, such as the merged counts of several tables."""
    ranked, path = rank_within_column(counts), fresh_dir(counts.sparkSession, "dictionaries")
    ranked.write.partitionBy("column_name").parquet(path)
    return counts.sparkSession.read.schema(ranked.schema).parquet(path).select(*ranked.columns)


def grouped_value_counts(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    """``(group, column_name, value, n)``: value counts of every group of rows, in one pass."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(group, cells.alias("p")).select(group, "p.*").filter("value is not null").groupBy(group, "column_name", "value").agg(F.count("*").alias("n"))


def merged_counts(grouped: DataFrame) -> DataFrame:
    """The value counts of several groups together."""
    return grouped.groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def dictionary_sizes(dictionaries: DataFrame) -> DataFrame:
    """Values per column: ``(column_name, size)``."""
    return dictionaries.groupBy("column_name").agg(F.count(F.lit(1)).alias("size"))


def collect_labels(dictionaries: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Values of each column in index order, on the driver: for the few classes of a target only."""
    rows = dictionaries.filter(F.col("column_name").isin(*columns)).select("column_name", "idx", "value").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for c in columns:
        ordered = sorted((r["idx"], r["value"]) for r in rows if r["column_name"] == c)
        out[c] = [v for _, v in ordered]
    return out


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame, columns: list[str], suffix: str = "_idx") -> DataFrame:
    """Append ``<column><suffix>`` (double) for each column by joining its dictionary.

    NULL and unseen values get the dictionary size. Dictionaries of up to
    ``TOP_VALUES`` values are broadcast. Of a longer one only the most frequent
    values are, so that none of them meets in one task; the rarer values of all
    long dictionaries are looked up together (see :func:`_rare_indexes`). A stream
    joins long dictionaries one by one, as its rows can't be joined with themselves.
    The new columns are marked as categories for MLlib's tree learners.
    """
    # One row per column: the sizes are a bounded, driver-side lookup.
    sizes = {r["column_name"]: r["size"] for r in dictionary_sizes(dictionaries).collect()}
    long = [c for c in columns if sizes.get(c, 0) > TOP_VALUES]
    out, frequent = df, max(1, TOP_VALUES // 50)
    if long and not df.isStreaming:
        out = _rare_indexes(df, dictionaries, long, frequent)
    for c in columns:
        size, text = sizes.get(c, 0), F.col(c).cast("string")
        known = dictionaries.filter(F.col("column_name") == c).select(F.col("value").alias("__value"), F.col("idx").alias("__top"))
        top = known.filter(F.col("__top") < frequent) if c in long else known
        out = out.join(F.broadcast(top), text == F.col("__value"), "left").drop("__value")
        index = F.col("__top")
        if c in long and df.isStreaming:
            rest = known.filter(F.col("__top") >= frequent).select("__value", F.col("__top").alias("__rest"), F.lit(0).alias("__zero"))
            # Rows that need no partner are spread over all tasks by a hash of the row.
            done = F.col(c).isNull() | F.col("__top").isNotNull()
            out = out.withColumn("__key", F.when(~done, text)).withColumn(
                "__spread", F.when(done, F.pmod(F.xxhash64(*df.columns), F.lit(1 << 16)) + 1).otherwise(0)
            )
            out = out.join(rest, (F.col("__key") == F.col("__value")) & (F.col("__spread") == F.col("__zero")), "left")
            index = F.coalesce("__top", "__rest")
        elif c in long:
            index = F.coalesce("__top", f"__rare{long.index(c)}")
        category = {"ml_attr": {"type": "nominal", "name": f"{c}{suffix}", "num_vals": size + 1}}
        indexed = F.coalesce(index, F.lit(size)).cast("double").alias(f"{c}{suffix}", metadata=category)
        out = out.select("*", indexed).drop("__top", "__rest", "__value", "__key", "__spread", "__zero")
    return out.drop(*[f"__rare{i}" for i in range(len(long))])


def _rare_indexes(df: DataFrame, dictionaries: DataFrame, columns: list[str], frequent: int) -> DataFrame:
    """Append ``__rare<i>``, the index of the i-th column's value if it is known and not among the ``frequent`` first.

    Only the values travel to the dictionaries, each with a key made of the row's
    values in these columns, and only their indexes travel back. So the cost of a
    further long dictionary doesn't depend on how wide the rows are.
    """
    texts = [F.col(c).cast("string") for c in columns]
    # Hashes pass over NULL, so the key also says where the NULLs are. It has 96 bits.
    parts = [*texts, *[t.isNull() for t in texts]]
    keyed = df.withColumns({"__k1": F.xxhash64(*parts), "__k2": F.hash(*parts)})
    known = dictionaries.filter(F.col("column_name").isin(*columns)).select(
        (F.array_position(F.array(*map(F.lit, columns)), F.col("column_name")) - 1).cast("int").alias("__i"), F.col("value").alias("__value"), "idx"
    )
    pairs = F.array(*[F.struct(F.lit(i).alias("__i"), t.alias("__value")) for i, t in enumerate(texts)])
    cells = keyed.select("__k1", "__k2", F.inline(pairs)).filter(F.col("__value").isNotNull())
    rare = cells.join(F.broadcast(known.filter(F.col("idx") < frequent)), ["__i", "__value"], "left_anti")
    found = rare.join(known.filter(F.col("idx") >= frequent), ["__i", "__value"]).select("__k1", "__k2", "__i", "idx")
    # Dealt by key first: an aggregation before the shuffle would send a whole row for every value.
    rows = found.repartition("__k1", "__k2").groupBy("__k1", "__k2").agg(
        *[F.max(F.when(F.col("__i") == i, F.col("idx"))).alias(f"__rare{i}") for i in range(len(columns))]
    )
    return keyed.join(rows, ["__k1", "__k2"], "left").drop("__k1", "__k2")
