"""Jobs that watch the live detector: attack waves, its quality, and drift of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.functions.labels import class_name, clean_attack_cat
from flowsentry.functions.parse import parse_fields, wide_parse
from flowsentry.functions.times import utc_day
from flowsentry.operators import encoding as enc
from flowsentry.operators import messages as msg
from flowsentry.operators.bundle import DetectorBundle
from flowsentry.operators.drift import feature_drift
from flowsentry.operators.incidents import alert_incidents
from flowsentry.plans import training
from flowsentry.schema import BENIGN, FLOW_FIELDS
from flowsentry.session import fresh_dir
from flowsentry.sources import tables
from flowsentry.streaming import detect
from flowsentry.streaming.first_messages import first_messages, follow_first_messages, state_session, tallied

DETECTOR = "mlp_mixed"


def _scored_stream(spark: SparkSession, messages_path: str, bundle_path: str, copied: list[str]) -> DataFrame:
    """Live messages with their verdicts and the raw fields ``copied``, as a stream with room for state."""
    session = state_session(spark)
    judged = msg.judge_messages(detect.topic_stream(session, messages_path))
    return detect.score_messages(msg.scorable_messages(judged), DetectorBundle.load(session, bundle_path), copied)


def follow_incidents(spark: SparkSession, messages_path: str, bundle_path: str, base: str) -> DataFrame:
    """Take all available messages, then list the incidents so far; ``base`` holds checkpoint and verdicts."""
    scored = _scored_stream(spark, messages_path, bundle_path, ["srcip", "stime", "dstip"])
    stime, _ = wide_parse("stime", T.LongType())
    follow_first_messages(scored.select("doc_id", "partition", "offset", "srcip", stime.alias("stime"), "dstip", "prediction"), base)
    alerts = first_messages(spark, base).filter((F.col("prediction") != BENIGN) & F.col("srcip").isNotNull() & F.col("stime").isNotNull())
    return alert_incidents(alerts)


def live_attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live detector's alerts as incidents: one row for each wave of attacks from a source."""
    bundle = f"{training.ensure_trained(spark, data_dir, DETECTOR)}/bundle"
    return follow_incidents(spark, tables.table_path(data_dir, "flow_messages"), bundle, fresh_dir(spark, "streams/incidents"))


def follow_quality(spark: SparkSession, messages_path: str, bundle_path: str, base: str) -> DataFrame:
    """Take all available messages, then judge the detector by day and class; ``base`` holds checkpoint and counts."""
    scored = _scored_stream(spark, messages_path, bundle_path, ["stime", "attack_cat"])
    stime, _ = wide_parse("stime", T.LongType())
    follow_first_messages(scored.select(
        "doc_id", "partition", "offset", utc_day(stime).alias("day"), class_name(clean_attack_cat("attack_cat")).alias("actual"),
        F.col("prediction").alias("predicted"),
    ), base, tally=True)
    pairs = tallied(spark, base).filter("day is not null")
    hit = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    sides = F.explode(F.array(
        F.struct(F.col("actual").alias("class_name"), F.col("n").alias("n_true"), F.lit(0).cast("long").alias("n_predicted"), hit.alias("tp")),
        F.struct(F.col("predicted").alias("class_name"), F.lit(0).cast("long").alias("n_true"), F.col("n").alias("n_predicted"), F.lit(0).cast("long").alias("tp")),
    ))
    counts = pairs.select("day", sides.alias("side")).groupBy("day", "side.class_name").agg(
        *[F.sum(f"side.{c}").alias(c) for c in ("n_true", "n_predicted", "tp")]
    )
    precision = F.when(F.col("n_predicted") == 0, 0.0).otherwise(F.col("tp") / F.col("n_predicted"))
    return counts.select("*", precision.alias("precision"), F.try_divide("tp", "n_true").alias("recall"))


def live_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the live detector by day and attack family, judged by replayed labels."""
    bundle = f"{training.ensure_trained(spark, data_dir, DETECTOR)}/bundle"
    return follow_quality(spark, tables.table_path(data_dir, "flow_messages"), bundle, fresh_dir(spark, "streams/quality"))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of live traffic has moved from the deployed detector's training flows."""
    _, encoding, sample, _ = training.TRAINING_SPECS[DETECTOR]
    trained_on = enc.prepare_rows(training.typed_flows(spark, data_dir, encoding), sample).filter("part = 'train'")
    scorable = msg.scorable_messages(msg.judge_messages(tables.flow_messages(spark, data_dir)))
    first = scorable.groupBy(msg.doc_id().alias("doc_id")).agg(F.min(F.struct("partition", "offset", *FLOW_FIELDS)).alias("first"))
    values, _ = parse_fields("wide")
    return feature_drift(trained_on, first.select("first.*").select(*values))
