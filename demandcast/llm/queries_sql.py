"""DuckDB equivalents of the corpus queries that can be expressed in SQL, written for clarity rather than scale."""

from string import ascii_lowercase, ascii_uppercase

NGRAM_JACCARD_JOIN = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id,
        regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS gram
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(gram) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (gram) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.n + other.n - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""

URL_FILTER = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(address, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, coalesce(url, '') AS address FROM pages)
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1"""

_ALPHANUMERIC_WORDS = rf"""unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
))"""

RANKED_SEARCH = f"""
WITH words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS term FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM words),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
postings AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        50 + 50 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS norm
    FROM counts, corpus
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_ALPHANUMERIC_WORDS} AS term FROM benchmark) JOIN postings USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
