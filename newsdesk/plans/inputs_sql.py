"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from newsdesk.functions.text import WHITE_SPACE

CLASS_NAMES = "['World', 'Sports', 'Business', 'Sci/Tech']"

HAS_VALID_LOGITS = """
    coalesce(len(logits) = 4 AND len(list_filter(logits, lambda x: isfinite(x))) = 4, false)
"""

PREDICTIONS = f"""
    SELECT DISTINCT *, (list_position(logits, list_max(logits)) - 1)::INT AS prediction
    FROM model_scores
    WHERE label BETWEEN 0 AND 3 AND {HAS_VALID_LOGITS}
"""

LATEST_MESSAGES = """
    SELECT * FROM news_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1
"""


def build_normalize_expr(text_expr: str) -> str:
    return f"regexp_replace(lower({text_expr}), '[^a-z0-9{WHITE_SPACE}]', '', 'g')"


def build_tokenize_expr(text_expr: str) -> str:
    return f"coalesce(regexp_extract_all({build_normalize_expr(text_expr)}, '[a-z0-9]+'), [])"


DOCUMENTS = (
    f"SELECT *, {build_tokenize_expr('description')} AS tokens FROM news_articles"
)
TRAIN_DOCUMENTS = f"{DOCUMENTS} WHERE split = 'train'"


def build_occurrences_query(documents_sql: str) -> str:
    """Build a query that returns one row per token occurrence, with its 0-based ``pos``."""
    return f"""
        SELECT * EXCLUDE (tokens), unnest(tokens) AS token,
               generate_subscripts(tokens, 1) - 1 AS pos
        FROM ({documents_sql})
    """


def build_ranked_tokens_query(documents_sql: str) -> str:
    """Build a query that assigns token IDs by frequency, with no vocabulary size limit."""
    return f"""
        SELECT token, count(*) AS n, count(DISTINCT row_id) AS n_articles,
               (row_number() OVER (ORDER BY count(*) DESC, min([row_id, pos])) + 1)::INT AS token_id
        FROM ({build_occurrences_query(documents_sql)})
        GROUP BY token
    """


def encoded(documents_sql: str, vocabulary_sql: str, key: str = "row_id") -> str:
    """Build a query that adds ``token_ids`` (padded or truncated to 128) and ``n_unknown``."""
    return f"""
        WITH texts AS ({documents_sql}), entries AS ({vocabulary_sql}),
        slots AS (
            SELECT {key}, unnest(range(128)) AS slot, unnest(tokens[:128]) AS word FROM texts),
        sequences AS (
            SELECT {key}, count(*) FILTER (token_id IS NULL)::INT AS n_unknown,
                   list(coalesce(token_id, (SELECT token_id FROM entries WHERE token = '<unk>'))
                        ORDER BY slot) AS token_ids
            FROM slots LEFT JOIN entries ON token = coalesce(word, '<pad>')
            GROUP BY {key})
        SELECT * FROM texts JOIN sequences USING ({key})
    """


def build_vocabulary_query(documents_sql: str, max_tokens: int) -> str:
    return f"""
        SELECT token, token_id, n FROM ({build_ranked_tokens_query(documents_sql)}) WHERE token_id < {max_tokens}
        UNION ALL VALUES ('<pad>', 0, 0), ('<unk>', 1, 0)
    """


def build_class_totals_query(predictions_sql: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, class,
               count(*) FILTER (label = class) AS n_true,
               count(*) FILTER (prediction = class) AS n_predicted,
               count(*) FILTER (label = prediction) AS n_correct
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM ({predictions_sql}))
        GROUP BY ALL
    """


def build_metrics_query(predictions_sql: str, group_keys: str) -> str:
    """Build a query that computes ``n_rows``, ``accuracy`` and ``macro_f1`` per group."""
    return f"""
        SELECT {group_keys}, sum(n_true)::BIGINT AS n_rows, sum(n_correct) / sum(n_true) AS accuracy,
               avg(2 * n_correct / (n_true + n_predicted)) AS macro_f1
        FROM ({build_class_totals_query(predictions_sql, group_keys)})
        GROUP BY ALL
    """


def build_confusion_cells_query(predictions_sql: str) -> str:
    return f"""
        WITH scored AS ({predictions_sql}),
        classes AS (SELECT DISTINCT model, unnest([label, prediction]) AS class FROM scored),
        grid AS (
            SELECT model, t.class AS label, p.class AS prediction
            FROM classes t JOIN classes p USING (model))
        SELECT model, label, prediction, count(row_id) AS n
        FROM grid LEFT JOIN scored USING (model, label, prediction)
        GROUP BY ALL
    """
