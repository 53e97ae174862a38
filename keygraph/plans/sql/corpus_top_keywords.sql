-- The twenty words that are keywords of the most documents.
WITH raw AS (SELECT DISTINCT doc_id, pos, regexp_replace(word, '^\s+|\s+$', '', 'g') AS word FROM candidate_words),
s AS (SELECT doc_id, word, row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS p
      FROM raw WHERE word IS NOT NULL AND word <> ''),
pairs AS (SELECT a.doc_id, a.p AS pos, b.p - a.p AS distance, a.word AS src, b.word AS dst
          FROM s a JOIN s b ON a.doc_id = b.doc_id AND b.p > a.p AND b.p < a.p + 4),
e AS (SELECT DISTINCT doc_id, src, dst FROM pairs),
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
, kw AS (SELECT * FROM ranked WHERE rank <= 5),
f AS (SELECT word, count(*) AS documents FROM kw GROUP BY word),
o AS (SELECT word, documents, row_number() OVER (ORDER BY documents DESC, word ASC) AS rank FROM f)
SELECT CAST(rank AS INTEGER) AS rank, word, documents FROM o WHERE rank <= 20
