"""Training jobs: fit, evaluate and save detector bundles; encoding reports.

Every training job reads the flow table under a declared schema, types it
(mixed encoding) with rejects quarantined, draws its keyed sample and
split, fits dictionaries on the training rows only, trains, saves the
bundle (encoder, model and class names together) and writes the holdout
predictions and metrics as tables beside it. Runs are kept in the shared
work folder, keyed by job and data folder, so jobs that need a detector
(batch or stream scoring) load the saved bundle instead of refitting.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.keyed import keyed_sample_condition
from flowsentry.operators import dictionaries as dicts
from flowsentry.operators import encoding as enc
from flowsentry.operators import metrics, training, wide
from flowsentry.operators.bundle import DetectorBundle
from flowsentry.schema import FEATURE_FIELDS, NUMERIC_FIELDS, TARGET
from flowsentry.session import fresh_dir, stable_dir
from flowsentry.sources import tables

# Job -> (estimator, encoding, keyed sample fraction, standardize features).
TRAINING_SPECS: dict[str, tuple[str, str, float | None, bool]] = {
    "decision_tree_categorical": ("decision_tree", enc.ALL_CATEGORICAL, 0.65, False),
    "decision_tree_mixed": ("decision_tree", enc.MIXED, 0.75, False),
    "random_forest_categorical": ("random_forest", enc.ALL_CATEGORICAL, 0.65, False),
    "random_forest_mixed": ("random_forest", enc.MIXED, 0.75, False),
    "gbt_one_vs_rest": ("gbt_one_vs_rest", enc.ALL_CATEGORICAL, 0.65, False),
    "gbt_binary": ("gbt_binary", enc.MIXED, 0.75, False),
    "naive_bayes_categorical": ("naive_bayes", enc.ALL_CATEGORICAL, 0.15, False),
    "naive_bayes_mixed": ("naive_bayes", enc.MIXED, 0.75, False),
    "mlp_categorical": ("mlp", enc.ALL_CATEGORICAL, 0.65, True),
    "mlp_mixed": ("mlp", enc.MIXED, 0.75, True),
    # Naive Bayes on every kept flow (no sample): the per-family detection report.
    "naive_bayes_report": ("naive_bayes", enc.MIXED, None, False),
}


def _data_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job's bundle, holdout predictions and metrics live."""
    return stable_dir(spark, "detectors", f"{job}-{_data_key(data_dir)}")


def _flows_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever the files of the flow table do; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables.table_path(data_dir, "flow_records"))
    seen = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(v) for v in files.agg(F.count("*"), F.sum(seen)).first())


def _latest_run(spark: SparkSession, data_dir: str, job: str, version: str | None = None) -> str | None:
    """Folder of the job's last finished run, of those on flows of ``version`` if given."""
    runs = tables.read_if_there(spark, f"{run_dir(spark, data_dir, job)}/runs", "path string, finished timestamp, flows string")
    if runs is None:
        return None
    return runs.filter(F.lit(True) if version is None else F.col("flows") == version).agg(F.max_by("path", "finished")).first()[0]


def typed_flows(spark: SparkSession, data_dir: str, encoding: str) -> DataFrame:
    """All flows as an encoding reads them: typed, without rejected records, or (all categorical) as text."""
    flows = tables.flow_records(spark, data_dir)
    return wide.parse_flows(flows, "wide") if encoding == enc.MIXED else flows


def training_rows(spark: SparkSession, data_dir: str, encoding: str, sample: float | None) -> DataFrame:
    """Flows prepared for training: typed (mixed), cleaned target, keyed sample and split."""
    # Learners pass over these rows many times, so they are dealt evenly over the cluster.
    return enc.prepare_rows(typed_flows(spark, data_dir, encoding), sample).repartition("flow_id")


def kept_training_rows(spark: SparkSession, data_dir: str, encoding: str, sample: float | None, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """The training rows and the persisted table they are read from; flows that the typing rejects go to ``quarantine``.

    Typing takes most of the time of a short training run, so it is done once for
    both: the persisted table holds the sampled flows and all rejected ones.
    """
    if encoding != enc.MIXED:
        rows = training_rows(spark, data_dir, encoding, sample).persist(StorageLevel.MEMORY_AND_DISK)
        return rows, rows
    bad = F.col("bad_column").isNotNull()
    wanted = F.lit(True) if sample is None else bad | keyed_sample_condition("flow_id", sample)
    judged = wide.judged_flows(tables.flow_records(spark, data_dir)).filter(wanted).repartition("flow_id").persist(StorageLevel.MEMORY_AND_DISK)
    wide.reject_records(judged.filter(bad)).write.mode("overwrite").parquet(quarantine)
    return enc.prepare_rows(judged.filter(~bad).drop("bad_column", "bad_text"), sample), judged


def holdout_metrics(pairs: DataFrame, job: str) -> DataFrame:
    """Accuracy, weighted precision, F1 and FPR of holdout pairs (actual, predicted)."""
    _, summary = metrics.pair_metrics(pairs.withColumn("model", F.lit(job)))
    return summary.select("model", F.col("n_pairs").cast("bigint"), "accuracy", "weighted_precision", "weighted_f1", "weighted_fpr")


def ensure_trained(
    spark: SparkSession, data_dir: str, job: str, retrain: bool = False, params: dict | None = None, current: bool = False, save_as: str | None = None,
    shared: dict | None = None,
) -> str:
    """Train ``job`` unless a finished run exists or ``retrain`` is set; return the run's folder.

    With ``current``, only a run on the flow table's present files will do. Every run
    has a folder of its own. It is finished once it is listed under ``runs``, after
    its bundle, quarantine, holdout predictions and metrics. Runs with ``params`` of
    their own are listed only under a name of their own, ``save_as``. Calls with the same
    dict ``shared`` encode flows once for all jobs that take the same ones the same way.
    """
    estimator, encoding, sample, scale = TRAINING_SPECS[job]
    version = _flows_version(spark, data_dir)
    if not retrain and not params and (latest := _latest_run(spark, data_dir, job, version if current else None)):
        return latest
    base = fresh_dir(spark, f"detectors/{save_as or job}")
    # The sampled, typed rows feed the dictionaries, the encoder, the learner
    # and the holdout scoring: parse them once and keep them for the run.
    rows, kept = kept_training_rows(spark, data_dir, encoding, sample, f"{base}/quarantine")
    try:
        encoded = {}
        # The binary detector leaves out some flows, so it has dictionaries of its own.
        if shared is not None and estimator != "gbt_binary":
            if (encoding, sample, version) not in shared:
                table = enc.fitted_dictionaries(rows, encoding)
                shared[encoding, sample, version] = {"dictionary_table": table, "indexed": training.stored_indexes(rows, table, encoding)}
            encoded = shared[encoding, sample, version]
        trained = training.train_detector(rows, estimator, encoding, scale=scale, params=params, **encoded)
        trained.bundle.save(f"{base}/bundle", overwrite=True)
        trained.train.groupBy(TARGET).agg(F.count("*").alias("n")).write.mode("overwrite").parquet(f"{base}/class_counts")
        training.holdout_predictions(trained).write.mode("overwrite").parquet(f"{base}/holdout")
        holdout = spark.read.parquet(f"{base}/holdout")
        holdout_metrics(holdout, save_as or job).write.mode("overwrite").parquet(f"{base}/holdout_metrics")
        if save_as or not params:
            finished = spark.range(1).select(F.lit(base).alias("path"), F.current_timestamp().alias("finished"), F.lit(version).alias("flows"))
            finished.write.mode("append").parquet(f"{run_dir(spark, data_dir, save_as or job)}/runs")
    finally:
        kept.unpersist()
    return base


def holdout(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Train a job on the flows as they are now; its holdout predictions ``flow_id, actual, predicted``."""
    return spark.read.parquet(f"{ensure_trained(spark, data_dir, job, retrain=True)}/holdout")


def load_bundle(spark: SparkSession, data_dir: str, job: str) -> DetectorBundle:
    """The saved bundle of a training job, loaded from storage."""
    return DetectorBundle.load(spark, f"{ensure_trained(spark, data_dir, job)}/bundle")


# ---- training jobs -------------------------------------------------------

def train_decision_tree_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree on all-categorical flows (0.65 sample): holdout predictions."""
    return holdout(spark, data_dir, "decision_tree_categorical")


def train_decision_tree_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree on typed flows (0.75 sample): holdout predictions."""
    return holdout(spark, data_dir, "decision_tree_mixed")


def train_random_forest_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on all-categorical flows (0.65 sample): holdout predictions."""
    return holdout(spark, data_dir, "random_forest_categorical")


def train_random_forest_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on typed flows (0.75 sample): holdout predictions."""
    return holdout(spark, data_dir, "random_forest_mixed")


def train_gbt_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees per family against the rest (all-categorical): holdout predictions."""
    return holdout(spark, data_dir, "gbt_one_vs_rest")


def train_gbt_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, attack versus benign (typed flows): holdout predictions."""
    return holdout(spark, data_dir, "gbt_binary")


def train_naive_bayes_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on all-categorical flows (0.15 sample): holdout predictions."""
    return holdout(spark, data_dir, "naive_bayes_categorical")


def train_naive_bayes_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on typed flows (0.75 sample): holdout predictions."""
    return holdout(spark, data_dir, "naive_bayes_mixed")


def train_mlp_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized perceptron on all-categorical flows (0.65 sample): holdout predictions."""
    return holdout(spark, data_dir, "mlp_categorical")


def train_mlp_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed detector: standardized perceptron on typed flows (0.75 sample)."""
    return holdout(spark, data_dir, "mlp_mixed")


def detector_jobs() -> list[str]:
    """Jobs that train a detector of their own, without the report's."""
    return [job for job in TRAINING_SPECS if job != "naive_bayes_report"]


def holdout_metrics_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of every training job on the flows as they are now, one row per job.

    The metrics are those that each job wrote beside its bundle; a job that has not
    run on these flows runs first.
    """
    shared: dict = {}
    runs = [(f"train_{job}", ensure_trained(spark, data_dir, job, current=True, shared=shared)) for job in detector_jobs()]
    tables_of = [spark.read.parquet(f"{path}/holdout_metrics").withColumn("job", F.lit(name)) for name, path in runs]
    return reduce(DataFrame.unionByName, tables_of).select(
        "job", F.col("n_pairs").alias("n_test"), "accuracy", "weighted_precision", "weighted_f1", "weighted_fpr"
    )


# ---- encoding reports ------------------------------------------------------

def _mixed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir, enc.MIXED, None)


def _categorical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read where they lie: the reports pass over them once or twice, which isn't worth a shuffle.
    return enc.prepare_rows(typed_flows(spark, data_dir, enc.ALL_CATEGORICAL))


def fit_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries of the text features and both targets, fitted on training rows."""
    return enc.fitted_dictionaries(_mixed_rows(spark, data_dir), enc.MIXED)


def apply_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept flow's text fields and targets indexed with the training dictionaries."""
    rows = _mixed_rows(spark, data_dir)
    table = enc.fitted_dictionaries(rows, enc.MIXED)
    cols = enc.dictionary_columns(enc.MIXED)
    indexed = dicts.apply_dictionaries(rows.select("flow_id", *cols), table, cols)
    return indexed.select("flow_id", *[f"{c}_idx" for c in ["srcip", "dstip", "proto", "state", "service", "label", TARGET]])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 numeric fields of each typed flow as one array; missing numbers as NaN."""
    typed = wide.parse_flows(tables.flow_records(spark, data_dir), "wide")
    nan = F.lit(float("nan"))
    return typed.select("flow_id", F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in NUMERIC_FIELDS]).alias("features"))


def encode_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed encoding of every kept flow: 47 features, target and label indexes."""
    rows = _mixed_rows(spark, data_dir)
    table = enc.fitted_dictionaries(rows, enc.MIXED)
    return enc.encode_table(rows, table, enc.MIXED)


def encode_all_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-categorical encoding of every flow: 47 feature indexes, target and label indexes."""
    rows = _categorical_rows(spark, data_dir)
    table = enc.fitted_dictionaries(rows, enc.ALL_CATEGORICAL)
    return enc.encode_table(rows, table, enc.ALL_CATEGORICAL).drop("part")


def max_bins_from_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest tree bin count of each encoding: largest feature dictionary plus one."""
    rows = []
    for encoding, prepared in ((enc.ALL_CATEGORICAL, _categorical_rows(spark, data_dir)), (enc.MIXED, _mixed_rows(spark, data_dir))):
        rows.append(enc.max_bins(enc.fitted_dictionaries(prepared, encoding), encoding))
    return spark.createDataFrame(
        [(r["encoding"], r["largest_column"], r["largest_size"], r["max_bins"], r["n_classes"]) for r in rows],
        "encoding string, largest_column string, largest_size bigint, max_bins bigint, n_classes bigint",
    )


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and sample standard deviation of each mixed-encoding feature."""
    rows = _mixed_rows(spark, data_dir)
    train = enc.assemble(rows.filter(F.col("part") == "train"), enc.fitted_dictionaries(rows, enc.MIXED), enc.MIXED)
    scaler = enc.fit_scaling(train, scale=True)
    mean, std = scaler.mean.toArray().tolist(), scaler.std.toArray().tolist()
    return spark.createDataFrame(
        [(i, FEATURE_FIELDS[i], float(mean[i]), float(std[i])) for i in range(len(FEATURE_FIELDS))],
        "pos int, feature_name string, mean double, std double",
    )


# ---- naive Bayes report -----------------------------------------------------

def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and feature log-probabilities of naive Bayes on the mixed encoding."""
    base = ensure_trained(spark, data_dir, "naive_bayes_report", current=True)
    if tables.read_if_there(spark, f"{base}/class_counts") is None:  # a run of an earlier version
        base = ensure_trained(spark, data_dir, "naive_bayes_report", retrain=True)
    bundle = DetectorBundle.load(spark, f"{base}/bundle")
    model = bundle.pipeline.stages[-1]
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    labels = enc.target_labels(bundle.dictionaries)
    # The run counted its own training flows, so they needn't be read and typed again.
    trained_on = spark.read.parquet(f"{base}/class_counts")
    counts = enc.target_indexer(labels).transform(trained_on).groupBy(enc.TARGET_COL).agg(F.sum("n").alias("n_c")).collect()
    seen = sorted((r[enc.TARGET_COL], r["n_c"]) for r in counts)
    out = [(float(c), int(n), float(pi[i]), [float(t) for t in theta[i]]) for i, (c, n) in enumerate(seen)]
    return spark.createDataFrame(out, "class_idx double, n_c bigint, log_prior double, theta array<double>")


def naive_bayes_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted family of every test flow under the naive Bayes detector."""
    return holdout(spark, data_dir, "naive_bayes_report")


def attack_family_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well is each attack family detected? Per-class rates of the naive Bayes detector.

    The overall accuracy and weighted precision, F1 and FPR are written as a
    table beside the holdout predictions (``holdout_metrics``).
    """
    pairs = naive_bayes_holdout_predictions(spark, data_dir).withColumn("model", F.lit("naive_bayes"))
    rates, _ = metrics.pair_metrics(pairs)
    return rates.select("class_name", "n_true", "n_predicted", "tp", "fpr", "precision", "recall")


# ---- comparison, bundles, batch scoring -------------------------------------

def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, tree and perceptron fitted on one shared split; holdout metrics of each."""
    base = fresh_dir(spark, "compare_models")
    rows, kept = kept_training_rows(spark, data_dir, enc.MIXED, 0.75, f"{base}/quarantine")
    table = enc.fitted_dictionaries(rows, enc.MIXED)
    indexed = training.stored_indexes(rows, table, enc.MIXED)
    out = None
    for model, (estimator, scale) in {
        "random_forest": ("random_forest", False),
        "decision_tree": ("decision_tree", False),
        "mlp": ("mlp", True),
    }.items():
        trained = training.train_detector(rows, estimator, enc.MIXED, scale=scale, dictionary_table=table, indexed=indexed)
        path = f"{base}/{model}"
        training.holdout_predictions(trained).write.mode("overwrite").parquet(path)
        pairs = spark.read.parquet(path).withColumn("model", F.lit(model))
        out = pairs if out is None else out.unionByName(pairs)
    _, summary = metrics.pair_metrics(out)
    summary.select(
        "model", F.col("n_pairs").cast("bigint").alias("n_test"), "accuracy", "weighted_precision", "weighted_f1"
    ).write.mode("overwrite").parquet(f"{base}/summary")
    kept.unpersist()
    return spark.read.parquet(f"{base}/summary")


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the typed naive Bayes bundle with overwrite, reload it in a new session, compare dictionaries."""
    base = ensure_trained(spark, data_dir, "naive_bayes_mixed")
    bundle = DetectorBundle.load(spark, f"{base}/bundle")
    target = fresh_dir(spark, "roundtrip")
    bundle.save(target, overwrite=True)
    other = spark.newSession()
    loaded = DetectorBundle.load(other, target)
    before = bundle.dictionaries.select("column_name", "value", "idx")
    after = loaded.dictionaries.select("column_name", "value", F.col("idx").alias("idx_loaded"))
    return before.join(after, ["column_name", "value"], "full").select(
        "column_name", "value", F.col("idx").cast("int"), F.col("idx_loaded").cast("int")
    )


def score_saved_model_batch(spark: SparkSession, data_dir: str, job: str = "mlp_mixed") -> DataFrame:
    """Load a saved bundle and score every kept flow: prediction index and class name."""
    bundle = load_bundle(spark, data_dir, job)
    flows = tables.flow_records(spark, data_dir)
    if bundle.encoding == enc.MIXED:
        flows = wide.parse_flows(flows, "wide")
    return bundle.predict(flows, keep=["flow_id"])
