-- What each word sends along each edge from the starting score 1.0.
WITH e AS (SELECT DISTINCT doc_id, src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT doc_id, src, count(*) AS d FROM e GROUP BY doc_id, src)
SELECT e.doc_id, e.src, e.dst, CAST(1.0 AS DOUBLE) / deg.d AS contribution
FROM e JOIN deg ON e.doc_id = deg.doc_id AND e.src = deg.src
