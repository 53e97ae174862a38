-- Each cleaned candidate paired with the next three candidates of its document.
WITH raw AS (SELECT DISTINCT doc_id, pos, regexp_replace(word, '^\s+|\s+$', '', 'g') AS word FROM candidate_words),
s AS (SELECT doc_id, word, row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS p
      FROM raw WHERE word IS NOT NULL AND word <> ''),
pairs AS (SELECT a.doc_id, a.p AS pos, b.p - a.p AS distance, a.word AS src, b.word AS dst
          FROM s a JOIN s b ON a.doc_id = b.doc_id AND b.p > a.p AND b.p < a.p + 4)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, CAST(distance AS INTEGER) AS distance, src, dst FROM pairs
