"""DuckDB SQL equivalents of the jobs with exact results. Queries read from a ``documents`` view."""

from __future__ import annotations

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS_SQL = f"SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents"


def _ngrams_sql(width: int) -> str:
    return f"""
        SELECT doc_id, unnest(range(1, len(words) - {width} + 2)) AS start,
            unnest([array_to_string(words[i:i + {width} - 1], ' ')
                    FOR i IN range(1, len(words) - {width} + 2)]) AS passage
        FROM worded"""


# The columns of ``line_quality`` that do not depend on its model.
BASE_STATISTICS = f"""
WITH worded AS ({_WORDS_SQL}),
repeated AS (
    SELECT doc_id, start FROM ({_ngrams_sql(5)})
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id),
lined AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
         IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded JOIN lined USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

REPEATED_WORDS = f"""
WITH worded AS ({_WORDS_SQL}),
repeated AS (
    SELECT doc_id, start FROM ({_ngrams_sql(20)})
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeated)
        USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM (
        SELECT doc_id, passage FROM ({_ngrams_sql(5)})
        UNION SELECT doc_id, array_to_string(words, ' ') FROM worded
        WHERE len(words) BETWEEN 1 AND 4)),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM shingles a JOIN shingles b USING (passage)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id)
GROUP BY doc_id
"""
