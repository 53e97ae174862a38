-- Two steps of the rank recursion on the merged corpus-wide graph.
WITH e AS (SELECT DISTINCT src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
w AS (SELECT e.src, e.dst, deg.d FROM e JOIN deg ON e.src = deg.src),
r0 AS (SELECT src AS word, CAST(1.0 AS DOUBLE) AS score FROM deg),
r1 AS (SELECT w.dst AS word, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(r.score / w.d) AS score
       FROM w JOIN r0 r ON r.word = w.src GROUP BY w.dst),
r2 AS (SELECT w.dst AS word, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(r.score / w.d) AS score
       FROM w JOIN r1 r ON r.word = w.src GROUP BY w.dst)
SELECT word, score FROM r2
