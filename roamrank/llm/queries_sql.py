"""DuckDB SQL equivalents of the corpus queries, where expressible, used as test references."""

import string

from roamrank.llm.queries import URL_RULES
from roamrank.llm.words import WORD_PATTERN


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _word_and_ngram_ctes(text_expr: str, ngram_size: int) -> str:
    """Build the ``docs``, ``words`` and ``runs`` (n-grams, including partial trailing ones) CTEs."""
    return f"""
    docs AS (
        SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '{WORD_PATTERN}') AS words,
               len(words) AS n_words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    runs AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run,
               count(*) OVER ahead = {ngram_size} AS is_full
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING))"""


SOURCE_SIZES = f"""
WITH {_word_and_ngram_ctes("text", 1)}
SELECT doc_id, n_words AS size, (sum(n_words) OVER (PARTITION BY source))::BIGINT AS source_size
FROM docs
"""

REPEATED_PASSAGES = f"""
WITH {_word_and_ngram_ctes("text", 20)},
repeats AS (
    SELECT doc_id, place AS start FROM runs WHERE is_full
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH {_word_and_ngram_ctes(_ascii_lower_sql("text"), 1)},
tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(words || [' ']) AS token
    FROM docs),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_word_and_ngram_ctes(_ascii_lower_sql("text"), 5)},
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run FROM runs WHERE is_full OR place = 1)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (run)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE other > origin)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = docs.doc_id) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE doc_id = docs.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = docs.doc_id) AS n_links
FROM docs
"""

MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules AS (SELECT *, split_part(rule, '/', 1) AS domain FROM unnest({list(URL_RULES)}) listed(rule))
SELECT page_id, host, path, max_by(rule, length(rule)) AS rule
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || domain) AND starts_with(domain || path, rule)
GROUP BY ALL
"""

QUALITY_MEASURES = f"""
WITH {_word_and_ngram_ctes("text", 3)},
repeats AS (FROM runs WHERE is_full QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeats),
lines AS (
    SELECT doc_id, line FROM docs, unnest(string_split(text, chr(10))) split(line)
    WHERE regexp_matches(line, '{WORD_PATTERN}'))
SELECT doc_id, n_words,
       (SELECT coalesce(sum(length(word)), 0)::BIGINT FROM words WHERE doc_id = docs.doc_id)
           AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       (SELECT count(*) - count(DISTINCT line) FROM lines WHERE doc_id = docs.doc_id)
           AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY ALL) USING (doc_id)
"""
