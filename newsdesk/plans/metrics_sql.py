"""DuckDB reference queries for the metrics jobs."""

from newsdesk.plans.inputs_sql import (
    CLASS_NAMES,
    DOCUMENTS,
    PREDICTIONS,
    HAS_VALID_LOGITS,
    build_class_totals_query,
    build_confusion_cells_query,
    build_metrics_query,
)

PREDICTED_CLASSES = f"""
    SELECT DISTINCT model, row_id,
           CASE WHEN {HAS_VALID_LOGITS}
                THEN (list_position(logits, list_max(logits)) - 1)::INT END AS prediction,
           {CLASS_NAMES}[prediction + 1] AS class_name,
           CASE WHEN label BETWEEN 0 AND 3 THEN prediction = label END AS is_correct
    FROM model_scores
"""

MODEL_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY round(macro_f1, 9) DESC, model DESC)::INT AS place,
           place = 1 AS is_best
    FROM ({build_metrics_query(PREDICTIONS, "model")})
"""

CLASS_METRICS = f"""
    SELECT model, class AS label, {CLASS_NAMES}[class + 1] AS class_name,
           n_true, n_predicted, n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
           coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall,
           2 * n_correct / (n_true + n_predicted) AS f1
    FROM ({build_class_totals_query(PREDICTIONS, "model")})
"""

CONFUSION_COUNTS = build_confusion_cells_query(PREDICTIONS)

NORMALIZED_CONFUSION = f"""
    SELECT model, {CLASS_NAMES}[label + 1] AS true_label,
           {CLASS_NAMES}[prediction + 1] AS predicted_label,
           coalesce(n / nullif(sum(n) OVER (PARTITION BY model, label), 0), 0) AS share
    FROM ({CONFUSION_COUNTS})
"""

CROSS_ENTROPY = f"""
    SELECT model, count(*) AS n_rows, avg(loss) AS mean_loss, max(loss) AS max_loss
    FROM (SELECT model,
                 list_max(logits) - logits[label + 1]
                 + ln(list_sum([exp(z - list_max(logits)) FOR z IN logits])) AS loss
          FROM ({PREDICTIONS}))
    GROUP BY model
"""

MODEL_PAIRS = f"""
    WITH scored AS (SELECT *, prediction = label AS ok FROM ({PREDICTIONS}))
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
           count(*) FILTER (a.ok AND b.ok) AS both_right,
           count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
           count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
           count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
           avg((a.prediction = b.prediction)::INT) AS agreement
    FROM scored a JOIN scored b ON a.row_id = b.row_id AND a.model < b.model
    GROUP BY ALL
"""

_PREDICTIONS_WITH_OUTLET = (
    f"SELECT p.*, outlet FROM ({PREDICTIONS}) p JOIN news_articles USING (row_id)"
)

METRICS_BY_OUTLET = build_metrics_query(_PREDICTIONS_WITH_OUTLET, "model, outlet")

ACCURACY_BY_LENGTH = f"""
    SELECT model,
           list_max([low FOR low IN [0, 1, 16, 32, 64, 129] IF low <= len(tokens)]) AS min_tokens,
           count(*) AS n_rows, count(*) FILTER (prediction <> p.label) AS n_errors,
           avg((prediction = p.label)::INT) AS accuracy
    FROM ({PREDICTIONS}) p JOIN ({DOCUMENTS}) USING (row_id)
    GROUP BY ALL
"""
