-- Each document's distinct directed edges.
SELECT DISTINCT doc_id, src, dst
FROM word_edges
WHERE src IS NOT NULL AND dst IS NOT NULL
