"""DuckDB reference SQL for some corpus queries, covering the output columns that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words
    FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0),
wanted AS (
    SELECT DISTINCT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM sized)),
phrases AS (
    SELECT row_id, unnest(starts) AS start,
           unnest(list_transform(starts, lambda s: array_to_string(words[s:s + size - 1], ' '))) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM texts, (SELECT DISTINCT size FROM sized))),
hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT row_id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN wanted USING (phrase))
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
"""

TEXT_MEASURES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, {_NON_SPACE_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_NON_SPACE_WORD_PATTERN})) AS lines
    FROM documents),
places AS (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
windows AS (
    SELECT row_id, start, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM places WINDOW along AS (PARTITION BY row_id ORDER BY start)),
repeated AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n_covered
    FROM (SELECT row_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""
