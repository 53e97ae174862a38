-- Candidates, distinct words, window pairs, edges and self-loops of every document.
WITH raw AS (SELECT DISTINCT doc_id, pos, regexp_replace(word, '^\s+|\s+$', '', 'g') AS word FROM candidate_words),
s AS (SELECT doc_id, word, row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS p
      FROM raw WHERE word IS NOT NULL AND word <> ''),
pairs AS (SELECT a.doc_id, a.p AS pos, b.p - a.p AS distance, a.word AS src, b.word AS dst
          FROM s a JOIN s b ON a.doc_id = b.doc_id AND b.p > a.p AND b.p < a.p + 4),
docs AS (SELECT DISTINCT doc_id FROM candidate_words),
e AS (SELECT DISTINCT doc_id, src, dst FROM pairs),
cw AS (SELECT doc_id, count(*) AS candidates, count(DISTINCT word) AS distinct_words FROM s GROUP BY doc_id),
cp AS (SELECT doc_id, count(*) AS pairs FROM pairs GROUP BY doc_id),
ce AS (SELECT doc_id, count(*) AS edges, sum(CASE WHEN src = dst THEN 1 ELSE 0 END) AS self_loops FROM e GROUP BY doc_id)
SELECT docs.doc_id,
       CAST(coalesce(candidates, 0) AS BIGINT) AS candidates,
       CAST(coalesce(distinct_words, 0) AS BIGINT) AS distinct_words,
       CAST(coalesce(pairs, 0) AS BIGINT) AS pairs,
       CAST(coalesce(edges, 0) AS BIGINT) AS edges,
       CAST(coalesce(self_loops, 0) AS BIGINT) AS self_loops
FROM docs LEFT JOIN cw USING (doc_id) LEFT JOIN cp USING (doc_id) LEFT JOIN ce USING (doc_id)
