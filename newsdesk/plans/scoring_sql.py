"""DuckDB reference query for scoring with the saved linear model."""

from newsdesk.plans.inputs_sql import DOCUMENTS, build_occurrences_query

_LOGITS = ", ".join(
    f"""(SELECT weights[{label + 1}] FROM layer_weights WHERE tensor = 'linear.bias')::DOUBLE
        + coalesce(sum(v * linear_coef[{label + 1}]) / sqrt(sum(v * v)), 0)"""
    for label in range(4)
)

LINEAR_SCORES = f"""
    WITH terms AS (
        SELECT row_id, tf * idf AS v, linear_coef
        FROM (SELECT row_id, token, count(*) AS tf FROM ({build_occurrences_query(DOCUMENTS)}) GROUP BY ALL)
        JOIN saved_vocab USING (token) JOIN token_weights USING (token_id)),
    scored AS (
        SELECT row_id, [{_LOGITS}] AS z
        FROM news_articles LEFT JOIN terms USING (row_id)
        GROUP BY row_id)
    SELECT row_id, z[1] AS logit_0, z[2] AS logit_1, z[3] AS logit_2, z[4] AS logit_3,
           (list_position(z, list_max(z)) - 1)::INT AS prediction
    FROM scored
"""
