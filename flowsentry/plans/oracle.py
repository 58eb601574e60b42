"""Reference SQL (DuckDB dialect) stating the exact result of queries that SQL can express.

Each constant reads the input tables as views named after them
(``flow_records``, ``flow_scores``, ``model_classes``, ...) and returns the
same columns as the Spark job of the same name. They serve as independent
checks of the DataFrame implementations in the tests.
"""

from __future__ import annotations

from flowsentry.schema import FLOW_FIELDS, TEXT_FIELDS, WIDE_DOUBLE_FIELDS

# Cleaned family and class name of flow_records.attack_cat.
_CLEAN = (
    "CASE WHEN trim(attack_cat) = '' THEN NULL WHEN trim(attack_cat) = 'Backdoor' THEN 'Backdoors' "
    "ELSE trim(attack_cat) END"
)

NORMALIZE_LABELS_SQL = f"""
SELECT flow_id, attack_cat, {_CLEAN} AS attack_cat_clean, coalesce({_CLEAN}, 'Normal') AS class_name
FROM flow_records
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT coalesce({_CLEAN}, 'Normal') AS class_name, count(*) AS n FROM flow_records GROUP BY 1)
SELECT class_name, n, n / sum(n) OVER () AS share, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c
"""

DISTINCT_LABELS_SQL = f"""
SELECT 'raw' AS stage, attack_cat, count(*) AS n FROM flow_records GROUP BY attack_cat
UNION ALL
SELECT 'clean' AS stage, {_CLEAN} AS attack_cat, count(*) AS n FROM flow_records GROUP BY 2
"""

LABEL_CONSISTENCY_SQL = f"""
SELECT flow_id, label, attack_cat, issue FROM (
  SELECT flow_id, label, attack_cat,
    CASE WHEN trim(label) IS NULL OR trim(label) NOT IN ('0', '1') THEN 'bad_label'
         WHEN trim(label) = '1' AND {_CLEAN} IS NULL THEN 'attack_without_family'
         WHEN trim(label) = '0' AND {_CLEAN} IS NOT NULL THEN 'family_on_benign' END AS issue
  FROM flow_records) WHERE issue IS NOT NULL
"""

UNSEEN_FAMILIES_SQL = f"""
SELECT attack_cat_clean, count(*) AS n, count(DISTINCT srcip) AS n_sources FROM (
  SELECT {_CLEAN} AS attack_cat_clean, srcip FROM flow_records)
WHERE attack_cat_clean IS NOT NULL AND attack_cat_clean NOT IN
  ('Generic', 'Exploits', 'Fuzzers', 'DoS', 'Reconnaissance', 'Analysis', 'Backdoors', 'Shellcode', 'Worms')
GROUP BY 1
"""

TOP_ATTACK_SOURCES_SQL = f"""
WITH p AS (
  SELECT srcip, {_CLEAN} AS family, count(*) AS n FROM flow_records
  WHERE srcip IS NOT NULL AND {_CLEAN} IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT srcip, sum(n) AS n_attacks, count(*) AS n_families,
         arg_min(family, (-n, family)) AS top_family FROM p GROUP BY srcip)
SELECT CAST(row_number() OVER (ORDER BY n_attacks DESC, srcip) AS INTEGER) AS rank,
       srcip, CAST(n_attacks AS BIGINT) AS n_attacks, n_families, top_family
FROM s ORDER BY n_attacks DESC, srcip LIMIT 20
"""

TOP_TARGETED_DESTINATIONS_SQL = f"""
WITH c AS (
  SELECT {_CLEAN} AS family, dstip, count(*) AS n FROM flow_records
  WHERE {_CLEAN} IS NOT NULL AND dstip IS NOT NULL GROUP BY 1, 2),
r AS (SELECT family, CAST(row_number() OVER (PARTITION BY family ORDER BY n DESC, dstip) AS INTEGER) AS rank, dstip, n FROM c)
SELECT family, rank, dstip, n FROM r WHERE rank <= 5
"""

_ALL_FIELDS = ", ".join(FLOW_FIELDS)
DUPLICATE_FLOWS_SQL = f"""
SELECT min(flow_id) AS first_flow_id, count(*) AS n_copies, srcip, dstip, stime
FROM flow_records GROUP BY {_ALL_FIELDS} HAVING count(*) >= 2
"""

_U = "CAST('0x' || substr(md5('{purpose}:0:' || CAST(flow_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0"
KEYED_SAMPLE_SQL = f"SELECT flow_id FROM flow_records WHERE {_U.format(purpose='sample')} < 0.65"
KEYED_SPLIT_SQL = (
    f"SELECT flow_id, CASE WHEN {_U.format(purpose='split')} < 0.7 THEN 'train' ELSE 'test' END AS part FROM flow_records"
)

PREVIEW_ROWS_SQL = "SELECT * FROM flow_records ORDER BY flow_id LIMIT 6"

TABLE_SHAPE_SQL = """
SELECT 'flow_records' AS table_name, count(*) AS n_rows, 50 AS n_columns FROM flow_records
UNION ALL SELECT 'flow_csv_lines', count(*), 4 FROM flow_csv_lines
UNION ALL SELECT 'flow_messages', count(*), 7 FROM flow_messages
UNION ALL SELECT 'flow_scores', count(*), 4 FROM flow_scores
UNION ALL SELECT 'model_classes', count(*), 3 FROM model_classes
"""


def _wide_check(c: str) -> str:
    """DuckDB condition: field ``c`` passes the wide parse."""
    if c in TEXT_FIELDS:
        return "TRUE"
    t = f"trim({c}, ' ')"
    if c in WIDE_DOUBLE_FIELDS:
        ok = f"regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    else:
        ok = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"
    return f"({c} IS NULL OR {t} = '' OR {ok})"


def _wide_value(c: str) -> str:
    if c in TEXT_FIELDS:
        return c
    t = f"trim({c}, ' ')"
    kind = "DOUBLE" if c in WIDE_DOUBLE_FIELDS else "BIGINT"
    return f"CASE WHEN {t} = '' THEN NULL ELSE TRY_CAST({t} AS {kind}) END AS {c}"


_FIRST_BAD = "CASE " + " ".join(f"WHEN NOT {_wide_check(c)} THEN '{c}'" for c in FLOW_FIELDS if c not in TEXT_FIELDS) + " END"

PARSE_FLOWS_WIDE_SQL = (
    "SELECT flow_id, " + ", ".join(_wide_value(c) for c in FLOW_FIELDS)
    + " FROM flow_records WHERE " + " AND ".join(_wide_check(c) for c in FLOW_FIELDS if c not in TEXT_FIELDS)
)

FLOW_RECORD_REJECTS_SQL = (
    "SELECT 'flow_records' AS source, flow_id AS record_id, 'bad_value' AS reason, bad_column, "
    "CASE " + " ".join(f"WHEN bad_column = '{c}' THEN {c}" for c in FLOW_FIELDS) + " END AS bad_text, 49 AS n_fields "
    f"FROM (SELECT *, {_FIRST_BAD} AS bad_column FROM flow_records) WHERE bad_column IS NOT NULL"
)

# Latest score per (flow, model) joined to flows and the model's class dictionary.
_PAIRS = f"""
latest AS (
  SELECT flow_id, model, arg_max(prediction, (scored_at, -prediction)) AS prediction
  FROM flow_scores GROUP BY flow_id, model),
dict AS (SELECT DISTINCT model, class_index, class_value FROM model_classes),
pairs AS (
  SELECT l.model, l.flow_id, l.prediction, f.srcip, f.dstip, f.service, f.stime, f.label,
         coalesce({_CLEAN.replace('attack_cat', 'f.attack_cat')}, 'Normal') AS actual,
         CASE WHEN d.model IS NULL THEN '__unmapped' ELSE coalesce(d.class_value, 'Normal') END AS predicted,
         d.class_value
  FROM latest l JOIN flow_records f ON f.flow_id = l.flow_id
  LEFT JOIN dict d ON d.model = l.model AND d.class_index = CAST(l.prediction AS INTEGER)),
mpairs AS (SELECT * FROM pairs WHERE model <> 'gbt_binary')
"""

def _rates(source: str) -> str:
    """CTEs from pairs relation ``source`` (model, actual, predicted) to per-class rates and summary."""
    return f"""
conf AS (SELECT model, actual, predicted, count(*) AS n FROM {source} GROUP BY 1, 2, 3),
t AS (SELECT model, actual AS class_name, sum(n) AS n_true, sum(CASE WHEN actual = predicted THEN n ELSE 0 END) AS tp FROM conf GROUP BY 1, 2),
p AS (SELECT model, predicted AS class_name, sum(n) AS n_predicted FROM conf GROUP BY 1, 2),
cc AS (
  SELECT coalesce(t.model, p.model) AS model, coalesce(t.class_name, p.class_name) AS class_name,
         coalesce(n_true, 0) AS n_true, coalesce(n_predicted, 0) AS n_predicted, coalesce(tp, 0) AS tp
  FROM t FULL JOIN p ON t.model = p.model AND t.class_name = p.class_name),
tot AS (SELECT model, sum(n_true) AS n_total FROM cc GROUP BY model),
rates AS (
  SELECT cc.*, tot.n_total,
    CASE WHEN n_predicted = 0 THEN 0.0 ELSE tp / n_predicted END AS precision,
    CASE WHEN n_true = 0 THEN NULL ELSE tp / n_true END AS recall,
    CASE WHEN n_total = n_true THEN NULL ELSE (n_predicted - tp) / (n_total - n_true) END AS fpr,
    n_true / n_total AS weight
  FROM cc JOIN tot USING (model)),
f1 AS (
  SELECT *, CASE WHEN precision + coalesce(recall, 0) = 0 THEN 0.0
                 ELSE 2 * precision * coalesce(recall, 0) / (precision + coalesce(recall, 0)) END AS f1 FROM rates),
summary AS (
  SELECT model, max(n_total) AS n_pairs, sum(tp) / max(n_total) AS accuracy,
         sum(CASE WHEN n_true > 0 THEN weight * recall END) AS weighted_recall,
         sum(weight * precision) AS weighted_precision, sum(weight * f1) AS weighted_f1,
         CASE WHEN count(CASE WHEN n_true > 0 THEN 1 END) > 1 THEN sum(CASE WHEN n_true > 0 THEN weight * fpr END) END AS weighted_fpr
  FROM f1 GROUP BY model)
"""


_RATES = _rates("mpairs")

CONFUSION_MATRIX_SQL = f"WITH {_PAIRS} SELECT model, actual, predicted, count(*) AS n FROM mpairs GROUP BY 1, 2, 3"
PER_CLASS_METRICS_SQL = (
    f"WITH {_PAIRS}, {_RATES} SELECT model, class_name, n_true, n_predicted, tp, fpr, precision, recall FROM rates"
)
ACCURACY_SQL = f"WITH {_PAIRS}, {_RATES} SELECT model, n_pairs, accuracy, weighted_recall FROM summary"
TEST_ERROR_SQL = f"WITH {_PAIRS}, {_RATES} SELECT model, 1 - accuracy AS test_error FROM summary"
WEIGHTED_PRECISION_SQL = f"WITH {_PAIRS}, {_RATES} SELECT model, weighted_precision FROM summary"
WEIGHTED_F1_SQL = f"WITH {_PAIRS}, {_RATES} SELECT model, weighted_f1 FROM summary"
WEIGHTED_FPR_SQL = f"WITH {_PAIRS}, {_RATES} SELECT model, weighted_fpr FROM summary"
MODEL_LEADERBOARD_SQL = (
    f"WITH {_PAIRS}, {_RATES} SELECT model, n_pairs, accuracy, weighted_precision, weighted_f1, "
    "CAST(rank() OVER (ORDER BY weighted_f1 DESC) AS INTEGER) AS rank FROM summary"
)
FALSE_ALARMS_SQL = (
    f"WITH {_PAIRS} SELECT model, flow_id, predicted, srcip, dstip, service FROM mpairs "
    "WHERE actual = 'Normal' AND predicted <> 'Normal'"
)
ALERTS_BY_SOURCE_SQL = f"""
WITH {_PAIRS},
a AS (
  SELECT model, srcip, count(*) AS n_alerts, count(CASE WHEN actual <> 'Normal' THEN 1 END) AS n_true_attacks
  FROM mpairs WHERE predicted <> 'Normal' AND srcip IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY n_alerts DESC, srcip) AS INTEGER) AS rank FROM a)
SELECT model, rank, srcip, n_alerts, n_true_attacks FROM r WHERE rank <= 20
"""
DAILY_ACCURACY_SQL = f"""
WITH {_PAIRS},
d AS (
  SELECT model, actual, predicted, TRY_CAST(trim(stime, ' ') AS BIGINT) AS t FROM mpairs
  WHERE regexp_full_match(trim(stime, ' '), '[+-]?[0-9]+'))
SELECT model, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_pairs,
       count(CASE WHEN actual = predicted THEN 1 END) / count(*) AS accuracy,
       CASE WHEN count(CASE WHEN actual <> 'Normal' THEN 1 END) = 0 THEN NULL ELSE
         count(CASE WHEN actual <> 'Normal' AND predicted <> 'Normal' THEN 1 END)
         / count(CASE WHEN actual <> 'Normal' THEN 1 END) END AS attack_recall
FROM d WHERE t IS NOT NULL GROUP BY 1, 2
"""
BINARY_DETECTION_SQL = f"""
WITH {_PAIRS},
b AS (
  SELECT model,
    CASE WHEN trim(label) = '1' THEN 'attack' WHEN trim(label) = '0' THEN 'benign' END AS actual,
    CASE WHEN (model = 'gbt_binary' AND coalesce(class_value = '1', FALSE))
           OR (model <> 'gbt_binary' AND predicted <> 'Normal') THEN 'attack' ELSE 'benign' END AS predicted
  FROM pairs),
bpairs AS (SELECT * FROM b WHERE actual IS NOT NULL),
{_rates("bpairs")}
SELECT s.model, s.n_pairs, s.accuracy, s.weighted_precision, s.weighted_f1,
       (SELECT recall FROM rates r WHERE r.model = s.model AND r.class_name = 'attack') AS attack_recall,
       (SELECT CASE WHEN n_true = 0 THEN NULL ELSE (n_true - tp) / n_true END FROM rates r
         WHERE r.model = s.model AND r.class_name = 'benign') AS benign_fpr
FROM summary s
"""

DECODE_PREDICTION_NAMES_SQL = """
WITH dict AS (SELECT DISTINCT model, class_index, class_value FROM model_classes)
SELECT s.flow_id, s.model, s.scored_at,
       CAST(s.prediction AS VARCHAR) AS prediction_text,
       CASE WHEN d.model IS NULL THEN CAST(s.prediction AS VARCHAR) ELSE coalesce(d.class_value, 'Normal') END AS predicted_class
FROM flow_scores s LEFT JOIN dict d ON d.model = s.model AND CAST(d.class_index AS DOUBLE) = s.prediction
"""

PROJECT_VERDICTS_SQL = """
WITH latest AS (
  SELECT flow_id, model, arg_max(prediction, (scored_at, -prediction)) AS prediction
  FROM flow_scores WHERE model = 'mlp' GROUP BY flow_id, model),
dict AS (SELECT DISTINCT model, class_index, class_value FROM model_classes)
SELECT l.flow_id,
       CASE WHEN d.model IS NULL THEN CAST(l.prediction AS VARCHAR) ELSE coalesce(d.class_value, 'Normal') END AS prediction,
       f.attack_cat, f.srcip, f.sport, f.dstip, f.dsport, f.proto, f.ct_flw_http_mthd
FROM latest l JOIN flow_records f ON f.flow_id = l.flow_id
LEFT JOIN dict d ON d.model = l.model AND CAST(d.class_index AS DOUBLE) = l.prediction
"""

FILL_MISSING_VERDICTS_SQL = (
    "SELECT flow_id, " + ", ".join(
        f"coalesce({c}, 'No') AS {c}"
        for c in ["prediction", "attack_cat", "srcip", "sport", "dstip", "dsport", "proto", "ct_flw_http_mthd"]
    ) + f" FROM ({PROJECT_VERDICTS_SQL})"
)

# Query name -> reference SQL.
ORACLE_SQL: dict[str, str] = {
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "distinct_labels": DISTINCT_LABELS_SQL,
    "label_consistency_check": LABEL_CONSISTENCY_SQL,
    "unseen_attack_families": UNSEEN_FAMILIES_SQL,
    "top_attack_sources": TOP_ATTACK_SOURCES_SQL,
    "top_targeted_destinations": TOP_TARGETED_DESTINATIONS_SQL,
    "duplicate_flows": DUPLICATE_FLOWS_SQL,
    "keyed_sample_rows": KEYED_SAMPLE_SQL,
    "keyed_train_test_split": KEYED_SPLIT_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "parse_flows_wide": PARSE_FLOWS_WIDE_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "per_class_metrics": PER_CLASS_METRICS_SQL,
    "accuracy": ACCURACY_SQL,
    "test_error": TEST_ERROR_SQL,
    "weighted_precision": WEIGHTED_PRECISION_SQL,
    "weighted_f1": WEIGHTED_F1_SQL,
    "weighted_fpr": WEIGHTED_FPR_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "false_alarms": FALSE_ALARMS_SQL,
    "alerts_by_source": ALERTS_BY_SOURCE_SQL,
    "daily_accuracy_by_model": DAILY_ACCURACY_SQL,
    "binary_detection_metrics": BINARY_DETECTION_SQL,
    "decode_prediction_names": DECODE_PREDICTION_NAMES_SQL,
    "project_verdicts": PROJECT_VERDICTS_SQL,
    "fill_missing_verdicts": FILL_MISSING_VERDICTS_SQL,
}
