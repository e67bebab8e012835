"""DuckDB reference queries for the corpus jobs."""

from newsdesk.plans.inputs_sql import CLASS_NAMES, DOCUMENTS

CHECKED_LINES = """
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM news_lines),
    fields AS (
        SELECT file_name, line_no, line, split_part(file_name, '/', 1) AS split,
               coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
               CASE WHEN json_type(doc, '$.label') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(doc ->> '$.label' AS BIGINT) END AS label,
               CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END AS title,
               CASE WHEN json_type(doc, '$.description') = 'VARCHAR'
                    THEN doc ->> '$.description' END AS own_text,
               CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS stand_in
        FROM parsed)
    SELECT *, coalesce(own_text, stand_in) AS description,
           CASE WHEN replace(line, ' ', '') = '' THEN 'blank'
                WHEN NOT is_object THEN 'malformed'
                WHEN label IS NULL OR label NOT BETWEEN 1 AND 4 THEN 'bad_label'
                WHEN description IS NULL THEN 'no_text'
                ELSE 'accepted' END AS verdict
    FROM fields
"""

INGESTED_CORPUS = f"""
    SELECT file_name, line_no, split,
           row_number() OVER (PARTITION BY split ORDER BY file_name, line_no) - 1 AS pos,
           label::INT AS label, title, description
    FROM ({CHECKED_LINES})
    WHERE verdict = 'accepted'
"""

IMPORTED_ARTICLES = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, split, label, title,
           description, NULL::VARCHAR AS outlet
    FROM ({CHECKED_LINES})
    WHERE verdict = 'accepted'
"""

REJECTED_LINES = f"""
    SELECT file_name, line_no, verdict AS reason, line
    FROM ({CHECKED_LINES})
    WHERE verdict NOT IN ('blank', 'accepted')
"""

FILE_REPORT = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (verdict = 'blank') AS n_blank,
           count(*) FILTER (verdict = 'malformed') AS n_malformed,
           count(*) FILTER (verdict = 'bad_label') AS n_bad_label,
           count(*) FILTER (verdict = 'no_text') AS n_no_text,
           count(*) FILTER (verdict = 'accepted') AS n_accepted,
           count(*) FILTER (verdict = 'accepted' AND own_text IS NULL) AS n_aliased,
           min(line_no) FILTER (verdict NOT IN ('blank', 'accepted')) AS first_bad_line
    FROM ({CHECKED_LINES})
    GROUP BY file_name
"""

JSON_RECORDS = (
    f"SELECT split, label, title, description FROM ({CHECKED_LINES}) WHERE is_object"
)

NORMALIZED_CORPUS = f"""
    SELECT origin, record_id, description, (topic - 1)::INT AS label,
           {CLASS_NAMES}[topic] AS class_name
    FROM (SELECT 'articles', row_id, description, label FROM news_articles
          UNION SELECT 'feed', message_id, text, label FROM news_feed
         ) AS records(origin, record_id, description, topic)
    WHERE topic BETWEEN 1 AND 4
"""

CORPUS_PROFILE = f"""
    SELECT split, label, coalesce(label BETWEEN 1 AND 4, false) AS label_valid,
           count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
           count(*) FILTER (description IS NULL) AS n_null_text,
           count(*) FILTER (len(tokens) = 0) AS n_no_tokens,
           count(*) FILTER (len(tokens) > 128) AS n_over_128,
           sum(len(tokens))::BIGINT AS n_tokens, max(len(tokens))::INT AS max_tokens
    FROM ({DOCUMENTS})
    GROUP BY split, label
"""

MERGED_CORPUS = """
    WITH winners AS (
        SELECT * FROM news_feed
        WHERE label BETWEEN 1 AND 4 AND text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1)
    SELECT row_id, coalesce(a.split, 'train') AS split, w.label, w.title, w.text AS description,
           w.outlet, w.message_id
    FROM winners w LEFT JOIN news_articles a USING (row_id)
    UNION ALL
    SELECT row_id, split, label, title, description, outlet, NULL
    FROM news_articles ANTI JOIN winners USING (row_id)
"""
