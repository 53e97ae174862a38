-- Vertices, edges, self-loops, largest out-degree and scored words of every document graph.
WITH docs AS (SELECT DISTINCT doc_id FROM word_edges),
e AS (SELECT DISTINCT doc_id, src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT doc_id, src, count(*) AS d FROM e GROUP BY doc_id, src),
w AS (SELECT e.doc_id, e.src, e.dst, deg.d FROM e JOIN deg ON e.doc_id = deg.doc_id AND e.src = deg.src),
r0 AS (SELECT doc_id, src AS word, CAST(1.0 AS DOUBLE) AS score FROM deg),
r1 AS (SELECT w.doc_id, w.dst AS word, sum(r.score / w.d) AS score
       FROM w JOIN r0 r ON r.doc_id = w.doc_id AND r.word = w.src GROUP BY w.doc_id, w.dst),
r2 AS (SELECT w.doc_id, w.dst AS word FROM w JOIN r1 r ON r.doc_id = w.doc_id AND r.word = w.src GROUP BY w.doc_id, w.dst),
v AS (SELECT doc_id, count(*) AS vertices FROM (SELECT doc_id, src AS word FROM e UNION SELECT doc_id, dst FROM e) GROUP BY doc_id),
s AS (SELECT doc_id, count(*) AS edges, sum(CASE WHEN src = dst THEN 1 ELSE 0 END) AS self_loops FROM e GROUP BY doc_id),
m AS (SELECT doc_id, max(d) AS max_out_degree FROM deg GROUP BY doc_id),
sc AS (SELECT doc_id, count(*) AS scored_words FROM r2 GROUP BY doc_id)
SELECT docs.doc_id,
       CAST(coalesce(v.vertices, 0) AS BIGINT) AS vertices,
       CAST(coalesce(s.edges, 0) AS BIGINT) AS edges,
       CAST(coalesce(s.self_loops, 0) AS BIGINT) AS self_loops,
       CAST(coalesce(m.max_out_degree, 0) AS INTEGER) AS max_out_degree,
       CAST(coalesce(sc.scored_words, 0) AS BIGINT) AS scored_words
FROM docs LEFT JOIN v USING (doc_id) LEFT JOIN s USING (doc_id) LEFT JOIN m USING (doc_id) LEFT JOIN sc USING (doc_id)
