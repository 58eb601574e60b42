"""Fit a detector on prepared flows and score its holdout.

One function covers every classifier family and both encodings: rows are
cleaned and split by key, dictionaries are fitted on the training part
only and joined to index the text, and the classifier is fitted on the encoded
training rows (persisted once, since MLlib's learners pass over
them many times). The result is a :class:`DetectorBundle`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.labels import binary_truth, class_name
from flowsentry.operators import encoding as enc
from flowsentry.operators import forest
from flowsentry.operators.boosting import binned, binned_numbers, boost, number_cuts
from flowsentry.operators.bundle import BINARY, MULTICLASS, ONE_VS_REST, DetectorBundle, family_class_names
from flowsentry.schema import FEATURE_FIELDS, TARGET
from flowsentry.session import fresh_dir

ESTIMATORS = ("decision_tree", "random_forest", "naive_bayes", "mlp", "gbt_binary", "gbt_one_vs_rest")


@dataclass
class TrainedDetector:
    """``indexed_test`` has the rows of ``test`` with the indexes that training looked up for them."""

    bundle: DetectorBundle
    train: DataFrame
    test: DataFrame
    dictionaries: DataFrame
    model: object
    indexed_test: DataFrame


FOREST_TREES = {"decision_tree": 1, "random_forest": 20}


def _estimator(kind: str, n_classes: int, params: dict):
    common = {"labelCol": enc.TARGET_COL, "featuresCol": enc.FEATURES_COL}
    if kind == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common).setParams(**params)
    if kind == "mlp":
        layers = params.pop("layers", None) or [len(FEATURE_FIELDS), 30, 15, n_classes]
        return MultilayerPerceptronClassifier(layers=layers, maxIter=100, blockSize=128, seed=1234, **common).setParams(**params)
    raise ValueError(f"unknown estimator {kind!r}; expected one of {ESTIMATORS}")


def stored_indexes(rows: DataFrame, dictionary_table: DataFrame, encoding: str) -> DataFrame:
    """Prepared rows with the indexes of their categories in place of the text, looked up and written once.

    Looking up every field takes most of the time of an all-categorical job. The
    learner, the holdout and other jobs on the same rows read the result.
    """
    path = fresh_dir(rows.sparkSession, "indexed")
    enc.index_features(rows, dictionary_table, encoding).drop(*enc.categorical_features(encoding)).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _fit_pipeline(assembled: DataFrame, estimator: str, encoding: str, scale: bool, n_classes: int, params: dict):
    """Fit scaling and a classifier on assembled training rows: ``(pipeline, model)``; trees are no stage of the pipeline."""
    cached = assembled.select(enc.RAW_FEATURES_COL, enc.TARGET_COL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaling = enc.fit_scaling(cached, scale)
        encoded = scaling.transform(cached)
        rows = encoded.select(vector_to_array(enc.FEATURES_COL).alias("features"), F.col(enc.TARGET_COL).alias("target"))
        if estimator in FOREST_TREES:
            nominal = encoded.schema[enc.FEATURES_COL].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
            size = {"trees": params.get("numTrees", FOREST_TREES[estimator]), "depth": params.get("maxDepth", 5)}
            model = forest.grow(rows, n_classes, {a["idx"]: a["num_vals"] for a in nominal}, **size)
            return PipelineModel([*enc.feature_stages(encoding), scaling]), model
        if estimator == "gbt_binary":
            cuts = number_cuts(rows, "features", [FEATURE_FIELDS.index(c) for c in enc.numeric_features(encoding)])
            model = boost(rows.select(binned_numbers(F.col("features"), cuts).alias("bins"), "target"), [1], cuts=cuts, **params)
            return PipelineModel([*enc.feature_stages(encoding), scaling]), model
        model = _estimator(estimator, n_classes, params).fit(encoded)
    finally:
        cached.unpersist()
    return PipelineModel([*enc.feature_stages(encoding), scaling, model]), model


def train_detector(
    rows: DataFrame,
    estimator: str,
    encoding: str,
    scale: bool = False,
    params: dict | None = None,
    dictionary_table: DataFrame | None = None,
    indexed: DataFrame | None = None,
) -> TrainedDetector:
    """Fit ``estimator`` on the ``train`` part of prepared ``rows`` (see ``prepare_rows``).

    Family models predict the cleaned attack family (benign is the extra
    bucket); ``gbt_binary`` predicts attack versus benign from the trimmed
    label flag, leaving out rows with any other flag. A ``dictionary_table``
    fitted on the same training rows may be passed in to share it between
    models, and so may the ``indexed`` rows that :func:`stored_indexes` made with it.
    """
    params = dict(params or {})
    binary = estimator == "gbt_binary"
    if binary:
        rows = rows.withColumn("_truth", binary_truth("label")).filter(F.col("_truth").isNotNull())
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")

    if dictionary_table is None:
        dictionary_table = enc.fitted_dictionaries(rows, encoding)

    if indexed is None:
        indexed = stored_indexes(rows, dictionary_table, encoding)
    learned = indexed.filter(F.col("part") == "train")

    if binary:
        target = F.when(F.col("_truth") == "attack", 1.0).otherwise(0.0)
        labelled = learned.withColumn(enc.TARGET_COL, target)
        class_values, class_names = ["0", "1"], ["benign", "attack"]
        n_classes = 2
    else:
        labels = enc.target_labels(dictionary_table)
        labelled = enc.target_indexer(labels).transform(learned)
        class_values, class_names = family_class_names(labels)
        n_classes = len(class_values)

    trees, kind = None, BINARY if binary else MULTICLASS
    if estimator == "gbt_one_vs_rest":
        categories = binned([f"{c}__idx" for c in enc.categorical_features(encoding)])
        model = trees = boost(labelled.select(categories.alias("bins"), F.col(enc.TARGET_COL).alias("target")), n_classes, **params)
        pipeline, kind = PipelineModel([]), ONE_VS_REST
    else:
        pipeline, model = _fit_pipeline(enc.assemble_indexed(labelled, encoding), estimator, encoding, scale, n_classes, params)
        trees = model if binary or estimator in FOREST_TREES else None
    bundle = DetectorBundle(
        pipeline=pipeline,
        class_values=class_values,
        class_names=class_names,
        kind=kind,
        encoding=encoding,
        dictionaries=dictionary_table,
        trees=trees,
    )
    return TrainedDetector(
        bundle=bundle, train=train, test=test, dictionaries=dictionary_table, model=model, indexed_test=indexed.filter(F.col("part") == "test")
    )


def holdout_predictions(trained: TrainedDetector, key: str = "flow_id") -> DataFrame:
    """``key, actual, predicted`` class names for every test row."""
    if trained.bundle.kind == BINARY:
        actual = F.col("_truth")
    else:
        actual = class_name(F.col(TARGET))
    scored = trained.bundle.predict_indexed(trained.indexed_test.withColumn("_actual", actual))
    return scored.select(key, F.col("_actual").alias("actual"), "predicted")
