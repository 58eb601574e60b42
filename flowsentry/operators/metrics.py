"""Detection quality from scored pairs: confusion counts and derived metrics.

Every metric derives from one long confusion table ``(model, actual,
predicted, n)``: a single aggregation over the scored pairs, map-side
combined, after which everything else works on a table of at most
models x classes^2 rows. Classes are compared by name, so an attack family a
model never saw stays its own class instead of being counted as benign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.labels import binary_truth, class_name, clean_attack_cat
from flowsentry.operators.broadcast import bounded_broadcast
from flowsentry.schema import BENIGN, TARGET, UNMAPPED

BINARY_MODELS = ("gbt_binary",)


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per (flow_id, model): the latest ``scored_at``, ties to the smaller prediction.

    Scores are hash-partitioned by ``flow_id`` first; that partitioning
    serves both this aggregation and the join with the flows that follows,
    so the scores are shuffled once.
    """
    best = F.max(F.struct(F.col("scored_at"), (-F.col("prediction")).alias("neg")))
    return (
        scores.repartition("flow_id")
        .groupBy("flow_id", "model")
        .agg(best.alias("b"))
        .select("flow_id", "model", F.col("b.scored_at").alias("scored_at"), (-F.col("b.neg")).alias("prediction"))
    )


def class_dictionary(classes: DataFrame) -> DataFrame:
    """Distinct ``(model, class_index, class_value)`` rows of saved label dictionaries."""
    return classes.select("model", "class_index", "class_value").distinct()


def scored_pairs(
    scores: DataFrame,
    flows: DataFrame,
    classes: DataFrame,
    flow_columns: tuple[str, ...] = (),
    models: str = "multiclass",
) -> DataFrame:
    """Latest score per (flow, model) with actual and predicted class names.

    ``actual`` is the class name of the flow's cleaned family; ``predicted``
    the class name of the model's dictionary entry for the prediction index,
    ``__unmapped`` when the dictionary has no such entry. ``class_value``
    keeps the stored dictionary text. ``models`` is ``multiclass``,
    ``binary`` or ``all``.
    """
    latest = latest_scores(scores)
    if models == "multiclass":
        latest = latest.filter(~F.col("model").isin(*BINARY_MODELS))
    elif models == "binary":
        latest = latest.filter(F.col("model").isin(*BINARY_MODELS))
    wanted = ["flow_id", TARGET] + [c for c in flow_columns if c not in ("flow_id", TARGET)]
    joined = latest.join(flows.select(*wanted), "flow_id")
    dictionary = bounded_broadcast(class_dictionary(classes)).withColumnRenamed("model", "dict_model")
    cond = (F.col("model") == F.col("dict_model")) & (F.col("prediction").cast("int") == F.col("class_index"))
    with_dict = joined.join(dictionary, cond, "left")
    predicted = F.when(F.col("dict_model").isNull(), F.lit(UNMAPPED)).otherwise(class_name("class_value"))
    return with_dict.select(
        "model",
        "flow_id",
        "prediction",
        "scored_at",
        class_name(clean_attack_cat(TARGET)).alias("actual"),
        predicted.alias("predicted"),
        F.col("dict_model").isNotNull().alias("mapped"),
        "class_value",
        *[c for c in wanted if c != "flow_id"],
    )


def confusion_counts(pairs: DataFrame, group: tuple[str, ...] = ("model",)) -> DataFrame:
    """Long confusion table: one row per (group, actual, predicted) that occurs."""
    return pairs.groupBy(*group, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def class_counts(confusion: DataFrame, group: tuple[str, ...] = ("model",)) -> DataFrame:
    """Per (group, class): n_true, n_predicted, tp, plus the group total N."""
    as_true = confusion.groupBy(*group, F.col("actual").alias("class_name")).agg(
        F.sum("n").alias("n_true"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp")
    )
    as_pred = confusion.groupBy(*group, F.col("predicted").alias("class_name")).agg(F.sum("n").alias("n_predicted"))
    per_class = as_true.join(as_pred, [*group, "class_name"], "full").select(
        *group,
        "class_name",
        F.coalesce("n_true", F.lit(0)).cast("bigint").alias("n_true"),
        F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )
    w = Window.partitionBy(*group)
    return per_class.withColumn("n_total", F.sum("n_true").over(w))


def per_class_rates(counts: DataFrame) -> DataFrame:
    """Precision (0 if never predicted), recall (NULL if never true), FPR, F1 and weight."""
    tp, n_true, n_pred, total = F.col("tp"), F.col("n_true"), F.col("n_predicted"), F.col("n_total")
    precision = F.when(n_pred == 0, F.lit(0.0)).otherwise(tp / n_pred)
    recall = F.when(n_true == 0, F.lit(None).cast("double")).otherwise(tp / n_true)
    fpr = F.when(total == n_true, F.lit(None).cast("double")).otherwise((n_pred - tp) / (total - n_true))
    out = counts.select("*", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    p, r = F.col("precision"), F.coalesce(F.col("recall"), F.lit(0.0))
    f1 = F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    return out.select("*", f1.alias("f1"), (n_true / total).alias("weight"))


def summary_metrics(rates: DataFrame, group: tuple[str, ...] = ("model",)) -> DataFrame:
    """Support-weighted metrics per group from per-class rates."""
    w = F.col("weight")
    n_actual_classes = F.count(F.when(F.col("n_true") > 0, 1))
    return rates.groupBy(*group).agg(
        F.first("n_total").alias("n_pairs"),
        (F.sum("tp") / F.first("n_total")).alias("accuracy"),
        F.sum(F.when(F.col("n_true") > 0, w * F.col("recall"))).alias("weighted_recall"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("f1")).alias("weighted_f1"),
        F.when(n_actual_classes > 1, F.sum(F.when(F.col("n_true") > 0, w * F.col("fpr")))).alias("weighted_fpr"),
    )


def pair_metrics(pairs: DataFrame, group: tuple[str, ...] = ("model",)) -> tuple[DataFrame, DataFrame]:
    """(per-class rates, summary) from scored pairs with ``actual``/``predicted``."""
    rates = per_class_rates(class_counts(confusion_counts(pairs, group), group))
    return rates, summary_metrics(rates, group)


def binary_pairs(pairs: DataFrame) -> DataFrame:
    """Collapse scored pairs to attack/benign truth and prediction.

    Truth comes from the trimmed label flag (other values leave the pair
    out); a binary model predicts attack for class value '1', a multiclass
    model for any class other than benign.
    """
    is_binary = F.col("model").isin(*BINARY_MODELS)
    pred_attack = F.when(is_binary, F.coalesce(F.col("class_value") == "1", F.lit(False))).otherwise(
        F.col("predicted") != BENIGN
    )
    return pairs.select(
        "model",
        binary_truth("label").alias("actual"),
        F.when(pred_attack, F.lit("attack")).otherwise(F.lit("benign")).alias("predicted"),
    ).filter(F.col("actual").isNotNull())


def binary_metrics(pairs_binary: DataFrame) -> DataFrame:
    """Two-class accuracy, weighted precision and F1, attack recall and benign FPR."""
    rates, summary = pair_metrics(pairs_binary)
    attack = rates.filter(F.col("class_name") == "attack").select(
        "model", F.col("recall").alias("attack_recall")
    )
    benign = rates.filter(F.col("class_name") == "benign").select(
        "model",
        F.when(F.col("n_true") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("n_true") - F.col("tp")) / F.col("n_true"))
        .alias("benign_fpr"),
    )
    return (
        summary.join(attack, "model", "left")
        .join(benign, "model", "left")
        .select("model", F.col("n_pairs").cast("bigint"), "accuracy", "weighted_precision", "weighted_f1", "attack_recall", "benign_fpr")
    )
