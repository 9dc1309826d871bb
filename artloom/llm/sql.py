"""DuckDB reference implementations of the queries in this package that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))])
        AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlaps_found AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM overlaps_found JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark WHERE n > 0),
windows AS (
    SELECT item_id::VARCHAR AS item_id,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM items),
stretches AS (
    SELECT doc_id, n, unnest(generate_series(1, len(words) - n + 1)) AS first_word,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM items)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + n)) AS word
    FROM stretches JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
