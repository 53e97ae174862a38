-- Problems of the tagger weights per (feature, tag), first that applies.
WITH p AS (SELECT feature, tag, count(*) AS rows, count(*) - count(weight) AS nulls,
                  count(DISTINCT weight) AS weights FROM tag_weights GROUP BY feature, tag),
b AS (SELECT DISTINCT tag FROM tag_weights WHERE feature = 'bias' AND weight IS NOT NULL),
c AS (SELECT p.*, CASE WHEN nulls > 0 THEN 'null_weight'
                       WHEN b.tag IS NULL THEN 'no_bias'
                       WHEN weights >= 2 THEN 'conflict'
                       WHEN rows >= 2 THEN 'repeat' END AS problem
      FROM p LEFT JOIN b ON p.tag = b.tag)
SELECT feature, tag, problem, rows FROM c WHERE problem IS NOT NULL
