-- The five best words of each document graph after two steps.
WITH e AS (SELECT DISTINCT doc_id, src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT doc_id, src, count(*) AS d FROM e GROUP BY doc_id, src),
w AS (SELECT e.doc_id, e.src, e.dst, deg.d FROM e JOIN deg ON e.doc_id = deg.doc_id AND e.src = deg.src),
r0 AS (SELECT doc_id, src AS word, CAST(1.0 AS DOUBLE) AS score FROM deg),
r1 AS (SELECT w.doc_id, w.dst AS word, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(r.score / w.d) AS score
       FROM w JOIN r0 r ON r.doc_id = w.doc_id AND r.word = w.src GROUP BY w.doc_id, w.dst),
r2 AS (SELECT w.doc_id, w.dst AS word, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(r.score / w.d) AS score
       FROM w JOIN r1 r ON r.doc_id = w.doc_id AND r.word = w.src GROUP BY w.doc_id, w.dst),
ranked AS (SELECT doc_id, word, score,
           row_number() OVER (PARTITION BY doc_id ORDER BY floor(score * 1e6 + 0.5001) DESC, word ASC) AS rank
           FROM r2)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, score FROM ranked WHERE rank <= 5
