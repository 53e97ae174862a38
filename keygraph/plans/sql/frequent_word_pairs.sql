-- The fifty directed pairs that are edges in the most documents.
WITH e AS (SELECT DISTINCT doc_id, src, dst FROM word_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
c AS (SELECT src, dst, count(*) AS documents FROM e GROUP BY src, dst),
ranked AS (SELECT src, dst, documents, row_number() OVER (ORDER BY documents DESC, src ASC, dst ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, src, dst, documents FROM ranked WHERE rank <= 50
