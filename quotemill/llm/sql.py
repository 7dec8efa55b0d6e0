"""DuckDB SQL reference implementations of the quality rules and substring deduplication."""

from quotemill.llm.quality import STOP_WORDS

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

QUALITY_RULES_SQL = rf"""
WITH texts AS ({_WORDS_SQL}), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS one,
                 unnest(words[2:]) AS two, unnest(words[3:]) AS three
          FROM texts)
    QUALIFY count(three) OVER (PARTITION BY doc_id, one, two, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM repeated, unnest([0, 1, 2]) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '[\pL\pM]')) AS letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
           len([w FOR w IN words IF lower(w) IN {tuple(STOP_WORDS)}
                AND (w = upper(w) OR w[2:] = lower(w[2:]))]) AS stop_words,
           len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) AS bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) AS ellipses
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, [name FOR name IN [
        CASE WHEN n_words < 50 THEN 'length' END,
        CASE WHEN n_repeat_words > 0.5 * n_words THEN 'repetition' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN letters < 0.6 * word_chars THEN 'letters' END,
        CASE WHEN capitals > 0.5 * letters THEN 'capitals' END,
        CASE WHEN stop_words < 0.04 * n_words THEN 'stop_words' END,
        CASE WHEN n_dup_lines > 0.5 * len(lines) THEN 'duplicate_lines' END,
        CASE WHEN bullets > 0.9 * len(lines) THEN 'bullet_lines' END,
        CASE WHEN ellipses > 0.3 * len(lines) THEN 'ellipsis_lines' END
    ] IF name IS NOT NULL] AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS ({_WORDS_SQL}), windows AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[n:n + 34], ' ') FOR n IN range(1, len(words) - 33)]) AS run
    FROM texts
), counted AS (
    SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS recurs FROM windows
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS stretch
    FROM covered WHERE removed
), spans AS (
    SELECT doc_id, list(span ORDER BY span) AS spans
    FROM (SELECT doc_id, {{'start': min(place), 'end': max(place) + 1}} AS span
          FROM stretches GROUP BY doc_id, stretch)
    GROUP BY doc_id
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256, coalesce(spans, []) AS removed_spans
FROM texts LEFT JOIN totals USING (doc_id) LEFT JOIN spans USING (doc_id)
"""
