"""Brute-force DuckDB SQL reference implementations for validating some of the corpus queries."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, page, line, position,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, md5(text) AS page, string_split(text, chr(10)) AS parts FROM documents)
    )
), totals AS (
    SELECT source, count(*) AS site_pages FROM (SELECT DISTINCT source, text FROM documents) GROUP BY source
), counted AS (
    SELECT l.*, site_pages, count(*) OVER same_line >= 5 AND 100 * count(*) OVER same_line > site_pages AS common
    FROM (SELECT DISTINCT source, page, content FROM lines WHERE content <> '') l
    JOIN totals t ON l.source IS NOT DISTINCT FROM t.source
    WINDOW same_line AS (PARTITION BY l.source, content)
), weighed AS (
    SELECT *, sum(if(common, 1, -1) * length(content)) OVER (PARTITION BY source, page) AS common_lead FROM counted
), compared AS (
    SELECT *, first_value(page) OVER (PARTITION BY source, content ORDER BY common_lead DESC, page DESC) AS typical
    FROM weighed WHERE common
), word_pairs AS (
    SELECT page, list(DISTINCT pair) AS pairs
    FROM (
        SELECT page, concat_ws(' ', unnest(words), unnest(words[2:])) AS pair
        FROM (SELECT md5(text) AS page, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
        WHERE page IN (SELECT page FROM compared)
    )
    GROUP BY page
), boilerplate AS (
    SELECT source, content
    FROM (
        SELECT DISTINCT source, content, site_pages,
               if(5 * len(list_intersect(a.pairs, b.pairs)) >= 4 * len(list_distinct(a.pairs || b.pairs)),
                  typical, c.page)
        FROM compared c JOIN word_pairs a ON a.page = c.page JOIN word_pairs b ON b.page = c.typical
    )
    GROUP BY source, content, site_pages HAVING count(*) >= 5 AND 100 * count(*) > site_pages
), cleaned AS (
    SELECT doc_id, count(b.content) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (b.content IS NULL), '') AS rest
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, source, if(whole, text, rest) AS text, if(whole, 0, coalesce(n_dropped_lines, 0)) AS n_dropped_lines
FROM (
    SELECT *, 10 * length(rest) <= length(text) AND len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) >= 50 AS whole
    FROM (SELECT doc_id, source, text FROM documents) LEFT JOIN cleaned USING (doc_id)
)
"""

NEAR_DUPLICATES_BY_WORD_PAIRS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[1:greatest(len(words) - 1, 1)]), unnest(words[2:])) AS shingle
    FROM split
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
