"""DuckDB SQL equivalents of the feed jobs' output tables."""

from newsdesk.plans.corpus_sql import CHECKED_LINES
from newsdesk.plans.inputs_sql import (
    encoded,
    build_occurrences_query,
    build_tokenize_expr,
)

_MESSAGES = f"SELECT *, {build_tokenize_expr('text')} AS tokens FROM (SELECT DISTINCT * FROM news_feed)"

ACCEPTED_LINES = f"""
    SELECT file_name, line_no, split, label::INT AS label, description
    FROM ({CHECKED_LINES})
    WHERE verdict = 'accepted'
"""

ENCODED_MESSAGES = f"""
    SELECT message_id, row_id, CASE WHEN label BETWEEN 1 AND 4 THEN label - 1 END::INT AS label,
           token_ids
    FROM ({encoded(_MESSAGES, "FROM saved_vocab", "message_id")})
"""

FEED_TOKEN_COUNTS = f"""
    SELECT token, count(*) AS n, count(DISTINCT message_id) AS n_messages,
           min(sent_at) AS first_sent_at
    FROM ({build_occurrences_query(_MESSAGES)})
    GROUP BY token
"""

DAILY_UNKNOWN_RATE = f"""
    WITH unknown AS (
        SELECT message_id, count(*) AS n
        FROM ({build_occurrences_query(_MESSAGES)}) ANTI JOIN saved_vocab USING (token)
        GROUP BY message_id)
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS n_messages,
           sum(len(tokens))::BIGINT AS n_tokens, coalesce(sum(n), 0)::BIGINT AS n_unknown,
           n_unknown / nullif(n_tokens, 0) AS unknown_share,
           count(*) FILTER (len(tokens) > 128) AS n_truncated
    FROM ({_MESSAGES}) LEFT JOIN unknown USING (message_id)
    GROUP BY sent_day
"""
