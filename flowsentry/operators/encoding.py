"""Feature encodings of flows, as stock MLlib stages built from dictionary tables.

Two encodings are supported:

* ``mixed``: the five text features are indexed; the 42 numbers pass through
  unscaled as doubles, a missing number becoming 0.
* ``all_categorical``: all 47 features are treated as categories and
  indexed from their text.

Either way the feature vector holds the 47 features in schema order. Text is
indexed by joining the dictionaries; the other stages (fill, assembler,
optional scaler) form a ``PipelineModel``. Both are saved with the classifier,
so batch and stream scoring apply exactly the encoding the model was trained
on.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.labels import clean_attack_cat
from flowsentry.operators import dictionaries as dicts
from flowsentry.operators.prepare import keyed_sample, keyed_split
from flowsentry.schema import BINARY_TARGET, FEATURE_FIELDS, TARGET, TEXT_FEATURES

MIXED = "mixed"
ALL_CATEGORICAL = "all_categorical"
ENCODINGS = (MIXED, ALL_CATEGORICAL)

RAW_FEATURES_COL = "features_unscaled"
FEATURES_COL = "features"
TARGET_COL = "target"


def categorical_features(encoding: str) -> list[str]:
    """Features indexed by a dictionary under ``encoding``."""
    if encoding == MIXED:
        return list(TEXT_FEATURES)
    if encoding == ALL_CATEGORICAL:
        return list(FEATURE_FIELDS)
    raise ValueError(f"unknown encoding {encoding!r}; expected one of {ENCODINGS}")


def numeric_features(encoding: str) -> list[str]:
    """Features passed through as numbers under ``encoding``."""
    cats = set(categorical_features(encoding))
    return [c for c in FEATURE_FIELDS if c not in cats]


def dictionary_columns(encoding: str) -> list[str]:
    """Columns a dictionary is fitted for: the categorical features, then the targets."""
    return categorical_features(encoding) + [BINARY_TARGET, TARGET]


def prepare_rows(
    flows: DataFrame, sample_fraction: float | None = None, seed: int = 0, train_fraction: float = 0.7
) -> DataFrame:
    """Clean the target, draw the keyed sample (if any) and tag the keyed split ``part``."""
    cleaned = flows.withColumn(TARGET, clean_attack_cat(TARGET))
    if sample_fraction is not None and sample_fraction < 1.0:
        cleaned = keyed_sample(cleaned, sample_fraction, seed)
    return keyed_split(cleaned, train_fraction, seed)


def index_features(rows: DataFrame, dictionary_table: DataFrame, encoding: str) -> DataFrame:
    """Append ``<feature>__idx`` for the categorical features of ``encoding``; NULL and unseen values share an extra index."""
    return dicts.apply_dictionaries(rows, dictionary_table, categorical_features(encoding), "__idx")


def feature_stages(encoding: str) -> list:
    """Fill and assemble stages producing ``features_unscaled`` from indexed rows."""
    cats = categorical_features(encoding)
    nums = numeric_features(encoding)
    stages = []
    if nums:
        fills = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0D) AS `{c}__num`" for c in nums)
        stages.append(SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__"))
    inputs = [f"{c}__idx" if c in cats else f"{c}__num" for c in FEATURE_FIELDS]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=RAW_FEATURES_COL, handleInvalid="keep"))
    return stages


def fit_scaling(unscaled: DataFrame, scale: bool):
    """Stage that makes ``features`` of ``features_unscaled``: a standard scaler with ``scale``, else a plain copy.

    The scaler centres each position on its training mean and divides by the
    sample standard deviation; a constant feature scales to 0.
    """
    if not scale:
        return SQLTransformer(statement=f"SELECT *, {RAW_FEATURES_COL} AS {FEATURES_COL} FROM __THIS__")
    return StandardScaler(inputCol=RAW_FEATURES_COL, outputCol=FEATURES_COL, withMean=True, withStd=True).fit(unscaled)


def assemble(rows: DataFrame, dictionary_table: DataFrame, encoding: str) -> DataFrame:
    """Append ``features_unscaled`` to prepared rows."""
    return assemble_indexed(index_features(rows, dictionary_table, encoding), encoding)


def assemble_indexed(indexed: DataFrame, encoding: str) -> DataFrame:
    """Append ``features_unscaled`` to rows of :func:`index_features`."""
    return PipelineModel(feature_stages(encoding)).transform(indexed)


def target_indexer(labels: list[str], input_col: str = TARGET, output_col: str = TARGET_COL) -> StringIndexerModel:
    """Index the cleaned target; NULL (benign) and unseen families get the extra bucket."""
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col, handleInvalid="keep")


def fitted_dictionaries(rows: DataFrame, encoding: str) -> DataFrame:
    """Dictionaries of an encoding fitted on the training part of ``rows``."""
    return dicts.fit_dictionaries(rows.filter(F.col("part") == "train"), dictionary_columns(encoding))


def target_labels(dictionary_table: DataFrame, column: str = TARGET) -> list[str]:
    """Values of one (small) target dictionary in index order."""
    return dicts.collect_labels(dictionary_table, [column])[column]


def encode_table(rows: DataFrame, dictionary_table: DataFrame, encoding: str, key: str = "flow_id") -> DataFrame:
    """``key, part, features (array), target, label_idx`` for every row."""
    indexed = assemble(rows, dictionary_table, encoding)
    indexed = target_indexer(target_labels(dictionary_table)).transform(indexed)
    indexed = target_indexer(target_labels(dictionary_table, BINARY_TARGET), BINARY_TARGET, "label_idx").transform(indexed)
    return indexed.select(
        key,
        "part",
        vector_to_array(F.col(RAW_FEATURES_COL)).alias("features"),
        F.col(TARGET_COL).alias("target"),
        F.col("label_idx"),
    )


def max_bins(dictionary_table: DataFrame, encoding: str) -> dict:
    """Smallest tree bin count an encoding needs, and its class count.

    ``largest_size`` is the largest feature dictionary (ties: first in
    schema order); one more bin holds the unknown bucket. ``n_classes`` is
    the target dictionary size plus the extra bucket.
    """
    sizes = {r["column_name"]: r["size"] for r in dicts.dictionary_sizes(dictionary_table).collect()}
    best, best_size = None, -1
    for c in categorical_features(encoding):
        s = sizes.get(c, 0)
        if s > best_size:
            best, best_size = c, s
    return {
        "encoding": encoding,
        "largest_column": best,
        "largest_size": int(best_size),
        "max_bins": int(best_size) + 1,
        "n_classes": int(sizes.get(TARGET, 0)) + 1,
    }
