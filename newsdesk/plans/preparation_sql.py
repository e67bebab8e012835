"""DuckDB reference queries for the cleaning and encoding jobs."""

from newsdesk.functions.text import WHITE_SPACE
from newsdesk.plans.inputs_sql import (
    DOCUMENTS,
    TRAIN_DOCUMENTS,
    encoded,
    build_vocabulary_query,
    build_normalize_expr,
    build_occurrences_query,
    build_ranked_tokens_query,
    build_tokenize_expr,
)

CLEANED_TEXTS = f"""
    SELECT row_id,
           regexp_replace({build_normalize_expr("description")},
                          '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS cleaned
    FROM news_articles
"""

TOKEN_LISTS = f"SELECT row_id, tokens, len(tokens)::INT AS n_tokens FROM ({DOCUMENTS})"

IDS_FROM_SAVED_VOCABULARY = f"""
    SELECT row_id, token_ids, least(len(tokens), 128)::INT AS n_kept, n_unknown,
           len(tokens) > 128 AS truncated
    FROM ({encoded(DOCUMENTS, "FROM saved_vocab")})
"""

IDS_FROM_FITTED_VOCABULARY = f"""
    SELECT row_id, split, token_ids
    FROM ({encoded(DOCUMENTS, build_vocabulary_query(TRAIN_DOCUMENTS, 20_000))})
"""

_LONG_DOCUMENTS = (
    f"SELECT doc_id AS row_id, {build_tokenize_expr('text')} AS tokens FROM documents"
)

LONG_DOCUMENT_IDS = f"""
    SELECT row_id AS doc_id, len(tokens)::INT AS n_tokens, token_ids
    FROM ({encoded(_LONG_DOCUMENTS, build_vocabulary_query(_LONG_DOCUMENTS, 10_000))})
"""

TFIDF_WEIGHTS = f"""
    WITH idf AS (
        SELECT token, ln(((SELECT count(*) FROM news_articles WHERE split = 'train') + 1)
                         / (n_articles + 1)) AS idf
        FROM ({build_ranked_tokens_query(TRAIN_DOCUMENTS)})
        WHERE token_id < 10000),
    terms AS (
        SELECT row_id, token, count(*)::INT AS tf, count(*) * any_value(idf) AS raw
        FROM ({build_occurrences_query(DOCUMENTS)}) JOIN idf USING (token)
        GROUP BY row_id, token)
    SELECT row_id, token, tf,
           coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY row_id)), 0), 0) AS weight
    FROM terms
"""
