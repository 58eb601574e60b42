"""Jobs over stored model predictions: confusion counts, metrics, alerts, verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.functions.parse import wide_parse
from flowsentry.functions.times import utc_day
from flowsentry.operators import metrics, verdicts
from flowsentry.schema import BENIGN
from flowsentry.sources import tables
from pyspark.sql import types as T


def _pairs(spark: SparkSession, data_dir: str, flow_columns: tuple[str, ...] = (), models: str = "multiclass") -> DataFrame:
    return metrics.scored_pairs(
        tables.flow_scores(spark, data_dir),
        tables.flow_records(spark, data_dir),
        tables.model_classes(spark, data_dir),
        flow_columns,
        models,
    )


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, summary = metrics.pair_metrics(_pairs(spark, data_dir))
    return summary


def decode_prediction_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored class indexes as text and as names from each model's own dictionary."""
    return verdicts.decode_prediction_names(tables.flow_scores(spark, data_dir), tables.model_classes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored flows per model, actual and predicted class; every occurring pair kept."""
    return metrics.confusion_counts(_pairs(spark, data_dir)).select("model", "actual", "predicted", "n")


def confusion_matrix_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense confusion matrices: one row per model and actual class, one column per predicted class.

    Column names are the class names seen in the long table (a bounded list,
    one entry per class), ordered by name; absent pairs are 0.
    """
    long = confusion_matrix(spark, data_dir)
    # Class names are a bounded list (one per class seen).
    names = sorted(r[0] for r in long.select("predicted").union(long.select("actual")).distinct().collect())
    dense = long.groupBy("model", "actual").pivot("predicted", names).agg(F.sum("n"))
    return dense.na.fill(0, subset=names).orderBy("model", "actual")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class: counts, false-positive rate, precision and recall."""
    rates, _ = metrics.pair_metrics(_pairs(spark, data_dir))
    return rates.select("model", "class_name", "n_true", "n_predicted", "tp", "fpr", "precision", "recall")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall accuracy per multiclass model, with weighted recall (equal to it)."""
    return _summary(spark, data_dir).select(
        "model", F.col("n_pairs").cast("bigint"), "accuracy", "weighted_recall"
    )


def test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus accuracy per multiclass model."""
    return _summary(spark, data_dir).select("model", (1 - F.col("accuracy")).alias("test_error"))


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision per multiclass model."""
    return _summary(spark, data_dir).select("model", "weighted_precision")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per multiclass model."""
    return _summary(spark, data_dir).select("model", "weighted_f1")


def weighted_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted false-positive rate per multiclass model."""
    return _summary(spark, data_dir).select("model", "weighted_fpr")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass models ranked by weighted F1 (ties share a rank)."""
    summary = _summary(spark, data_dir)
    return summary.select(
        "model",
        F.col("n_pairs").cast("bigint"),
        "accuracy",
        "weighted_precision",
        "weighted_f1",
        F.rank().over(Window.orderBy(F.desc("weighted_f1"))).cast("int").alias("rank"),
    )


def binary_detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack-versus-benign quality of every model, binary or multiclass."""
    pairs = _pairs(spark, data_dir, ("label",), models="all")
    return metrics.binary_metrics(metrics.binary_pairs(pairs))


def daily_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and attack recall per multiclass model and UTC day of flow start."""
    pairs = _pairs(spark, data_dir, ("stime",))
    stime, ok = wide_parse("stime", T.LongType())
    dated = pairs.select(
        "model", "actual", "predicted", F.when(ok, stime).alias("t")
    ).filter(utc_day("t").isNotNull())
    is_attack = F.col("actual") != BENIGN
    return dated.groupBy("model", utc_day("t").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        (F.count(F.when(F.col("actual") == F.col("predicted"), 1)) / F.count(F.lit(1))).alias("accuracy"),
        F.try_divide(
            F.count(F.when(is_attack & (F.col("predicted") != BENIGN), 1)),
            F.count(F.when(is_attack, 1)),
        ).cast("double").alias("attack_recall"),
    )


def alerts_by_source(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per multiclass model, the ``k`` sources with most attack alerts."""
    pairs = _pairs(spark, data_dir, ("srcip",))
    alerts = pairs.filter((F.col("predicted") != BENIGN) & F.col("srcip").isNotNull())
    per_source = alerts.groupBy("model", "srcip").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count(F.when(F.col("actual") != BENIGN, 1)).alias("n_true_attacks"),
    )
    w = Window.partitionBy("model").orderBy(F.desc("n_alerts"), F.asc("srcip"))
    return per_source.select("model", F.row_number().over(w).alias("rank"), "srcip", "n_alerts", "n_true_attacks").filter(
        F.col("rank") <= k
    ).select("model", F.col("rank").cast("int"), "srcip", "n_alerts", "n_true_attacks")


def false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign flows a multiclass model flagged as an attack, with the wrong family."""
    pairs = _pairs(spark, data_dir, ("srcip", "dstip", "service"))
    return pairs.filter((F.col("actual") == BENIGN) & (F.col("predicted") != BENIGN)).select(
        "model", "flow_id", "predicted", "srcip", "dstip", "service"
    )


def project_verdicts(spark: SparkSession, data_dir: str, model: str = "mlp") -> DataFrame:
    """Document-store verdicts of one model: eight text fields, NULLs kept."""
    return verdicts.project_verdicts(
        tables.flow_scores(spark, data_dir), tables.flow_records(spark, data_dir), tables.model_classes(spark, data_dir), model
    )


def fill_missing_verdicts(spark: SparkSession, data_dir: str, model: str = "mlp") -> DataFrame:
    """Search-index verdicts of one model: every missing field written as No."""
    return verdicts.fill_missing(project_verdicts(spark, data_dir, model))
