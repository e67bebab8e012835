"""DuckDB reference queries for the vocabulary jobs."""

from newsdesk.plans.inputs_sql import (
    DOCUMENTS,
    LATEST_MESSAGES,
    TRAIN_DOCUMENTS,
    build_vocabulary_query,
    build_occurrences_query,
    build_ranked_tokens_query,
    build_tokenize_expr,
)

TOKEN_COUNTS = f"""
    SELECT token, count(*) AS n, count(DISTINCT row_id) AS n_articles,
           min(row_id) AS first_row_id, min([row_id, pos])[2]::INT AS first_pos
    FROM ({build_occurrences_query(TRAIN_DOCUMENTS)})
    GROUP BY token
"""

VOCABULARY = build_vocabulary_query(TRAIN_DOCUMENTS, 10_000)

_CURRENT_TEXTS = f"""
    SELECT row_id, {build_tokenize_expr("if(message_id IS NULL, description, text)")} AS tokens
    FROM news_articles FULL JOIN ({LATEST_MESSAGES}) USING (row_id)
    WHERE split = 'train' OR (message_id IS NOT NULL AND split IS DISTINCT FROM 'test')
"""

VOCABULARY_CHANGES = f"""
    SELECT token, saved.token_id AS old_id,
           CASE WHEN fresh.token_id < 10000 THEN fresh.token_id::BIGINT END AS new_id,
           coalesce(n, 0) AS n,
           CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'dropped'
                ELSE 'kept' END AS status
    FROM saved_vocab saved FULL JOIN ({build_ranked_tokens_query(_CURRENT_TEXTS)}) fresh USING (token)
    WHERE token NOT IN ('<pad>', '<unk>') AND (old_id IS NOT NULL OR new_id IS NOT NULL)
"""

COVERAGE = f"""
    SELECT split, max_tokens, count(token) AS n_tokens,
           count(*) FILTER (is_unknown) AS n_unknown,
           n_unknown / nullif(n_tokens, 0) AS unknown_share,
           count(DISTINCT row_id) FILTER (is_unknown) AS n_articles_hit
    FROM (SELECT *, token IS NOT NULL AND coalesce(token_id >= max_tokens, true) AS is_unknown
          FROM (SELECT row_id, split, unnest([1000, 5000, 10000, 20000, 50000]) AS max_tokens
                FROM news_articles)
          LEFT JOIN (SELECT row_id, token FROM ({build_occurrences_query(DOCUMENTS)})) USING (row_id)
          LEFT JOIN ({build_ranked_tokens_query(TRAIN_DOCUMENTS)}) USING (token))
    GROUP BY split, max_tokens
"""

LENGTH_COSTS = f"""
    SELECT split, max_length, count(*) AS n_articles,
           count(*) FILTER (k > max_length) AS n_truncated,
           sum(least(k, max_length))::BIGINT AS tokens_kept,
           sum(greatest(k - max_length, 0))::BIGINT AS tokens_cut,
           1 - tokens_kept / (n_articles * max_length) AS pad_share
    FROM (SELECT split, len(tokens) AS k, unnest([32, 64, 128, 256]) AS max_length
          FROM ({DOCUMENTS}))
    GROUP BY split, max_length
"""

UNKNOWN_TOKENS_BY_OUTLET = f"""
    WITH counts AS (
        SELECT outlet, token, count(*) AS n, sum(count(*)) OVER (PARTITION BY outlet) AS total
        FROM ({build_occurrences_query(DOCUMENTS)})
        GROUP BY outlet, token)
    SELECT outlet, row_number() OVER (PARTITION BY outlet ORDER BY n DESC, token)::INT AS place,
           token, n, sum(n) OVER (PARTITION BY outlet) / total AS outlet_unknown_share
    FROM counts ANTI JOIN saved_vocab USING (token)
    QUALIFY place <= 5
"""

DISTINCTIVE_CLASS_TOKENS = f"""
    WITH counts AS (
        SELECT label, token, count(*) AS n_class,
               (sum(count(*)) OVER (PARTITION BY token) - count(*))::BIGINT AS n_other
        FROM ({build_occurrences_query(TRAIN_DOCUMENTS)})
        WHERE label BETWEEN 1 AND 4
        GROUP BY label, token)
    SELECT (label - 1)::INT AS label,
           row_number() OVER (PARTITION BY label ORDER BY n_other - n_class, token)::INT AS place,
           token, n_class, n_other
    FROM counts
    QUALIFY place <= 50
"""
