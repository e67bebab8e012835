"""DuckDB reference queries for the error analysis jobs."""

from newsdesk.plans.inputs_sql import (
    CLASS_NAMES,
    DOCUMENTS,
    PREDICTIONS,
    HAS_VALID_LOGITS,
    build_confusion_cells_query,
    build_occurrences_query,
    build_metrics_query,
)

LABEL_NAME_COLUMNS = f"""
    {CLASS_NAMES}[label + 1] AS true_label, {CLASS_NAMES}[prediction + 1] AS predicted_label
"""

ALL_ERRORS = f"SELECT * FROM ({PREDICTIONS}) WHERE prediction <> label"

_TEST_PREDICTIONS = f"""
    SELECT * FROM ({PREDICTIONS})
    JOIN (SELECT row_id, description, row_number() OVER (ORDER BY row_id) - 1 AS pos
          FROM news_articles WHERE split = 'test') USING (row_id)
"""

PUBLISHED_RESULTS = f"""
    WITH matrix_rows AS (
        SELECT model, label, list(n ORDER BY prediction) AS cells,
               coalesce(sum(n) FILTER (label <> prediction), 0) AS n_errors
        FROM ({build_confusion_cells_query(_TEST_PREDICTIONS)})
        GROUP BY ALL),
    matrices AS (
        SELECT model, list(cells ORDER BY label) AS confusion_matrix, sum(n_errors) AS n_errors
        FROM matrix_rows
        GROUP BY model)
    SELECT model, accuracy, macro_f1, confusion_matrix,
           row_number() OVER (ORDER BY round(macro_f1, 9) DESC, model DESC) = 1 AS is_best,
           least(n_errors, 10)::INT AS n_sampled
    FROM ({build_metrics_query(_TEST_PREDICTIONS, "model")}) JOIN matrices USING (model)
"""

TEST_ERRORS = f"""
    SELECT model, pos, {LABEL_NAME_COLUMNS}, row_id AS row_index,
           coalesce(description, '') AS description
    FROM ({_TEST_PREDICTIONS})
    WHERE prediction <> label
"""

SCORE_ALIGNMENT = f"""
    WITH test AS (SELECT row_id, label AS topic FROM news_articles WHERE split = 'test')
    SELECT model, count(DISTINCT s.row_id) AS n_scored, count(*) - n_scored AS n_repeats,
           (SELECT count(*) FROM test) - count(DISTINCT test.row_id) AS n_missing,
           n_scored - count(DISTINCT test.row_id) AS n_stray,
           count(DISTINCT test.row_id) FILTER (topic IS DISTINCT FROM label::BIGINT + 1)
               AS n_label_conflicts,
           count(DISTINCT s.row_id) FILTER (NOT {HAS_VALID_LOGITS}) AS n_bad_logits,
           n_scored = (SELECT count(*) FROM test) AND n_stray + n_label_conflicts = 0 AS aligned
    FROM model_scores s LEFT JOIN test ON s.row_id = test.row_id
    GROUP BY model
"""

HARD_ARTICLES = f"""
    WITH scored AS ({PREDICTIONS}),
    totals AS (
        SELECT row_id, count(*)::INT AS n_models,
               count(*) FILTER (prediction <> label)::INT AS n_wrong
        FROM scored
        GROUP BY row_id),
    commonest AS (
        SELECT row_id, prediction FROM scored
        WHERE prediction <> label
        GROUP BY row_id, prediction
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, prediction) = 1)
    SELECT row_id, n_models, n_wrong, {CLASS_NAMES}[prediction + 1] AS predicted_label, description
    FROM totals JOIN commonest USING (row_id) JOIN news_articles USING (row_id)
    WHERE n_models >= 2 AND n_wrong > n_models / 2
"""

WORST_ERRORS = f"""
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY margin DESC, row_id)::INT AS place,
           row_id, {LABEL_NAME_COLUMNS}, margin, description
    FROM (SELECT *, list_max(logits) - logits[label + 1] AS margin FROM ({_TEST_PREDICTIONS}))
    WHERE prediction <> label
    QUALIFY place <= 20
"""

DISTINCTIVE_CONFUSION_TOKENS = f"""
    WITH words AS (
        SELECT row_id, token, count(*) OVER (PARTITION BY token) AS n_articles
        FROM (SELECT DISTINCT row_id, token FROM ({build_occurrences_query(DOCUMENTS)}) WHERE split = 'test')),
    counts AS (
        SELECT label, prediction, token, count(DISTINCT row_id) AS n_errors, n_articles,
               n_errors / n_articles AS share
        FROM ({PREDICTIONS}) JOIN words USING (row_id)
        WHERE prediction <> label
        GROUP BY label, prediction, token, n_articles
        HAVING n_errors >= 3)
    SELECT label, prediction,
           row_number() OVER (PARTITION BY label, prediction
                              ORDER BY share DESC, n_errors DESC, token)::INT AS place,
           token, n_errors, n_articles, share
    FROM counts
    QUALIFY place <= 10
"""
