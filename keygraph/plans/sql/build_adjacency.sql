-- Sorted distinct targets and out-degree of every source word.
WITH e AS (SELECT DISTINCT doc_id, src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT doc_id, src, list_sort(list(dst)) AS neighbors, CAST(count(*) AS INTEGER) AS out_degree
FROM e GROUP BY doc_id, src
