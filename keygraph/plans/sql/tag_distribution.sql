-- Tokens, documents and share of every normalised tag.
WITH t AS (SELECT DISTINCT * FROM tagged_tokens),
g AS (SELECT upper(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag, doc_id FROM t)
SELECT tag, count(*) AS tokens, count(DISTINCT doc_id) AS documents,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM g GROUP BY tag
