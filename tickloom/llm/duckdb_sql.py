"""Brute-force DuckDB SQL versions of the corpus reports, used to cross-check the Spark code."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_LINKS = rf"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE one <> other AND 100 * shared >= 90 * (a.n + b.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAR_DUPLICATE_GROUPS = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_LINKS})"
)

_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_PASSAGES = """[array_to_string(words[i:i + width - 1], ' ')
    FOR i IN generate_series(1, len(words) - width + 1)]"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_TERMS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, width, unnest({_PASSAGES}) AS passage
    FROM (SELECT item_id, {_TERMS} AS words, least(len(words), 13) AS width FROM benchmark)
    WHERE width > 0),
passages AS (
    SELECT doc_id, unnest({_PASSAGES}) AS passage,
           unnest(generate_series(1, len(words) - width + 1)) AS start
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
