-- Starting score 1.0 for every word with an outgoing edge.
SELECT DISTINCT doc_id, src AS word, CAST(1.0 AS DOUBLE) AS score
FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL
