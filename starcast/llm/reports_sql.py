"""Corpus reports in DuckDB SQL, implemented directly from their definitions."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c) AS shingle
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
               unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
        FROM split)
    WHERE c IS NOT NULL OR place = 1),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS goal FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON goal = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(goal) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place,
           unnest(parts) AS a, unnest(parts[2:]) AS b, unnest(parts[3:]) AS c
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, coalesce(regexp_matches(a || b || c, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY a, b, c ORDER BY doc_id, place) > 1 AS later
    FROM lines),
covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS gone
    FROM judged),
edged AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(place) AS n_lines, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       coalesce(string_agg(a, chr(10) ORDER BY place) FILTER (NOT gone),
                if(count(place) > 0, '', NULL)) AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN edged USING (doc_id)
GROUP BY doc_id
"""
