-- Scores after one damped update from the starting scores.
WITH e AS (SELECT DISTINCT doc_id, src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT doc_id, src, count(*) AS d FROM e GROUP BY doc_id, src)
SELECT e.doc_id, e.dst AS word, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(CAST(1.0 AS DOUBLE) / deg.d) AS score
FROM e JOIN deg ON e.doc_id = deg.doc_id AND e.src = deg.src
GROUP BY e.doc_id, e.dst
