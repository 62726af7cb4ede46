"""DuckDB SQL reference implementations of selected corpus queries, used for comparison in tests."""

_WORDS_SQL = r"""
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

_LINES_SQL = """
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents)
"""

DOCUMENTS_WITHOUT_BOILERPLATE = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM ({_LINES_SQL})
),
boilerplate AS (
    SELECT bare, true AS goes FROM lines WHERE bare <> ''
    GROUP BY bare HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT doc_id, count(goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, source, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH docs AS ({_WORDS_SQL}),
lines AS (
    SELECT *, regexp_replace(
        lower(array_to_string(regexp_extract_all(line, '[^\x20\x09-\x0D]+'), ' ')),
        '[0-9]+', '0', 'g') AS normal
    FROM ({_LINES_SQL}) WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) > 20 AS goes FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated, count(*) FILTER (goes) AS removed,
           sum(CASE WHEN goes THEN 0 ELSE length(normal) END) < 0.5 * sum(length(normal)) AS thin
    FROM judged GROUP BY doc_id
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM docs
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
         range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND NOT coalesce(thin, false) AS kept,
       coalesce(removed, 0) AS n_lines_removed, coalesce(thin, false) AS depleted
FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

REPEATED_WINDOW_REPORT = f"""
WITH docs AS ({_WORDS_SQL}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM docs
),
covered AS (
    SELECT DISTINCT doc_id, place + step AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
         range(13) AS steps(step)
),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
