"""DuckDB SQL for the corpus jobs whose result SQL can state, by the plainest means. The tests compare the two."""

FILTER_URLS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT row_number() OVER () AS n, page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
    FROM pages
), urls AS (
    SELECT n, page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path
    FROM parts
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""

MARK_EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# For tables in which no two texts share an id.
REMOVE_REPEATED_LINES = r"""
WITH split AS (
    SELECT DISTINCT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, n::INTEGER AS n, lines[n + 1] AS line, lines[n + 1 : n + 3] AS passage
    FROM split, unnest(range(len(lines))) AS numbers(n)
), repeats AS (
    SELECT *, len(passage) = 3 AND regexp_matches(array_to_string(passage, ''), '[^\x20\x09-\x0D]')
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id NULLS FIRST, n) > 1 AS is_repeat
    FROM numbered
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY n ROWS 2 PRECEDING) AS removed FROM repeats
), edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER in_order AS opens,
        removed AND NOT lead(removed, 1, false) OVER in_order AS closes
    FROM marked
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY n)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT removed), '') AS rest,
        count(*) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
        list(n ORDER BY n) FILTER (opens) AS starts, list(n + 1 ORDER BY n) FILTER (closes) AS ends
    FROM edged
    GROUP BY doc_id
)
SELECT d.doc_id, CASE WHEN d.text IS NOT NULL THEN rest END AS text, n_lines, n_removed_lines,
    coalesce([{'start': span[1], 'end': span[2]} FOR span IN list_zip(starts, ends)], []) AS removed_spans
FROM documents d JOIN cleaned c ON d.doc_id IS NOT DISTINCT FROM c.doc_id
"""
