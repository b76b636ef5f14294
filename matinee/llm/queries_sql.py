"""DuckDB equivalents of the corpus reports expressible in SQL, run against a ``documents`` view."""

from matinee.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

LINE_DEDUP_REPORT = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

SUBSTRING_DEDUP_REPORT = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS parts FROM documents),
words AS (
    SELECT doc_id, len(parts) AS n, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM split),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words),
repeats AS (
    SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

QUALITY_REPORT = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) steps(step)
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words
                IF contains(' {" ".join(STOP_WORDS.values())} ', ' ' || lower(word) || ' ')])
               AS n_stop_words,
           greatest(len(lines), 1) AS per_line, greatest(len(words), 1) AS per_word
    FROM split LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN n_repeat_words / per_word > 0.5 THEN 'repeat_word_share' END,
        CASE WHEN word_chars / per_word NOT BETWEEN 3 AND 12 THEN 'mean_word_length' END,
        CASE WHEN n_symbols / per_word > 0.1 THEN 'symbols_per_word' END,
        CASE WHEN n_stop_words / per_word < 0.02 THEN 'stop_word_share' END,
        CASE WHEN n_capitals / greatest(word_chars, 1) > 0.4 THEN 'capital_share' END,
        CASE WHEN n_dup_lines / per_line > 0.5 THEN 'dup_line_share' END,
        CASE WHEN n_words / per_line < 3 THEN 'words_per_line' END) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""
