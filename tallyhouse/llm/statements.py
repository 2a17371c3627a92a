"""Reference SQL for the parts of the corpus jobs that can be expressed in SQL.

The queries target DuckDB and favour clarity over performance. Tests compare the jobs' output
against them; the jobs themselves never run them.
"""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    QUALIFY len(content) = 8
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(8) s(step)
    GROUP BY doc_id
),
lined AS (
    SELECT *,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(repeated.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

URL_RULE_MATCHES_SQL = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY start = 1 OR lead(word, 2) OVER in_order IS NOT NULL
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
