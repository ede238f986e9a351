"""Jobs that evaluate stored classifier outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlens.operators import evaluation as EV
from scanlens.sources.tables import read_table


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_predictions")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and log loss per service model."""
    return EV.classification_metrics(_preds(spark, data_dir))


_P_TRUE_SQL = "list_filter(probabilities, lambda e: e.label = label)[1].p"

CLASSIFICATION_METRICS_SQL = f"""
WITH r AS (SELECT *, {_P_TRUE_SQL} AS pt FROM service_predictions),
m AS (SELECT model_id, count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(-ln(greatest(coalesce(pt, 0.0), 1e-15))) AS log_loss,
             count(*) FILTER (WHERE pt IS NULL) AS unseen_label_rows
      FROM r GROUP BY model_id),
cls AS (SELECT model_id, label AS c FROM r UNION SELECT model_id, prediction FROM r),
k AS (SELECT cls.model_id, cls.c,
        (SELECT count(*) FROM r WHERE r.model_id = cls.model_id AND label = c AND prediction = c) AS tp,
        (SELECT count(*) FROM r WHERE r.model_id = cls.model_id AND label <> c AND prediction = c) AS fp,
        (SELECT count(*) FROM r WHERE r.model_id = cls.model_id AND label = c AND prediction <> c) AS fn,
        (SELECT count(*) FROM r WHERE r.model_id = cls.model_id AND label = c) AS support
      FROM cls),
w AS (SELECT model_id, sum(support * CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END)
                       / sum(support) AS weighted_f1 FROM k GROUP BY model_id)
SELECT model_id, rows, accuracy, weighted_f1, log_loss, unseen_label_rows FROM m JOIN w USING (model_id)
"""


def ranking_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated reciprocal rank, hit rate and their harmonic mean at k = 1, 5, 30."""
    return EV.ranking_metrics_at_k(_preds(spark, data_dir))


RANKING_METRICS_AT_K_SQL = f"""
WITH r AS (SELECT model_id, label, probabilities, {_P_TRUE_SQL} AS pt FROM service_predictions),
rk AS (SELECT model_id, CASE WHEN pt IS NOT NULL THEN
          len(list_filter(probabilities, lambda e: e.p > pt OR (e.p = pt AND e.label > label))) + 1 END AS rank FROM r),
ks AS (SELECT * FROM (VALUES (1), (5), (30)) v(k)),
a AS (SELECT model_id, CAST(k AS INTEGER) AS k,
             avg(CASE WHEN rank <= k THEN 1.0 / rank ELSE 0.0 END) AS precision_at_k,
             avg(CASE WHEN rank <= k THEN 1.0 ELSE 0.0 END) AS recall_at_k
      FROM rk, ks GROUP BY model_id, k)
SELECT model_id, k, precision_at_k, recall_at_k,
       CASE WHEN precision_at_k + recall_at_k > 0
            THEN 2 * precision_at_k * recall_at_k / (precision_at_k + recall_at_k) ELSE 0.0 END AS f1_at_k
FROM a
"""


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most probable classes of every prediction row."""
    return EV.top_k_classes(_preds(spark, data_dir), 5)


TOP_K_CLASSES_SQL = """
WITH e AS (SELECT model_id, row_id, unnest(probabilities) AS e FROM service_predictions),
r AS (SELECT model_id, row_id, e.label AS class_label, e.p AS p,
             row_number() OVER (PARTITION BY model_id, row_id ORDER BY e.p DESC, e.label DESC) AS rank FROM e)
SELECT model_id, row_id, CAST(rank AS INTEGER) AS rank, class_label, p FROM r WHERE rank <= 5
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per true and predicted class of each model."""
    return EV.confusion_counts(_preds(spark, data_dir))


CONFUSION_COUNTS_SQL = """
SELECT model_id, label, prediction, count(*) AS rows FROM service_predictions GROUP BY ALL
"""


def bucket_multilabel_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and micro F1 of the per-bucket host predictions."""
    return EV.multilabel_f1(spark, read_table(spark, data_dir, "bucket_predictions"))


_BUCKET_COUNTS_SQL = """
WITH c AS (SELECT bucket, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
           FROM bucket_predictions GROUP BY bucket),
g AS (SELECT CAST(range AS INTEGER) AS bucket, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn
      FROM range(656) LEFT JOIN c ON c.bucket = range)"""

BUCKET_MULTILABEL_F1_SQL = _BUCKET_COUNTS_SQL + """
SELECT avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END) AS macro_f1,
       CASE WHEN 2 * sum(tp) + sum(fp) + sum(fn) > 0
            THEN 2.0 * sum(tp) / (2 * sum(tp) + sum(fp) + sum(fn)) ELSE 0.0 END AS micro_f1
FROM g
"""


def bucket_multilabel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bucket and averaged precision, recall, F1 and support."""
    return EV.multilabel_report(spark, read_table(spark, data_dir, "bucket_predictions"))


def _m(tp, fp, fn):
    return (f"CASE WHEN {tp} + {fp} > 0 THEN 1.0 * {tp} / ({tp} + {fp}) ELSE 0.0 END AS precision, "
            f"CASE WHEN {tp} + {fn} > 0 THEN 1.0 * {tp} / ({tp} + {fn}) ELSE 0.0 END AS recall, "
            f"CASE WHEN 2 * {tp} + {fp} + {fn} > 0 THEN 2.0 * {tp} / (2 * {tp} + {fp} + {fn}) ELSE 0.0 END AS f1")


BUCKET_MULTILABEL_REPORT_SQL = _BUCKET_COUNTS_SQL + f""",
b AS (SELECT CAST(bucket AS VARCHAR) AS name, {_m('tp', 'fp', 'fn')}, tp + fn AS support FROM g),
s AS (SELECT ip, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM bucket_predictions GROUP BY ip),
sm AS (SELECT {_m('tp', 'fp', 'fn')}, tp + fn AS support FROM s)
SELECT name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM b
UNION ALL SELECT 'micro avg', {_m('sum(tp)', 'sum(fp)', 'sum(fn)')}, CAST(sum(tp + fn) AS BIGINT) FROM g
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM b
UNION ALL SELECT 'weighted avg',
  CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0.0 END,
  CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0.0 END,
  CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0.0 END, CAST(sum(support) AS BIGINT) FROM b
UNION ALL SELECT 'samples avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM sm
"""
