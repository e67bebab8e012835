"""DuckDB reference queries that reproduce the output of selected jobs from the same tables."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([words[n : n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM worded WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, width, unnest(range(1, len(words) + 1)) AS place,
        unnest([words[n : n + width - 1] FOR n IN range(1, len(words) + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (width, passage)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

TEXT_STATISTICS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[n : n + 2] FOR n IN range(1, len(words) - 1)]) AS passage
    FROM worded
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
