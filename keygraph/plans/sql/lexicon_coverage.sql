-- Per given tag: tokens, tokens the cleaned lexicon knows, and known tokens with the same tag.
WITH r AS (SELECT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word,
                  upper(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM lexicon),
n AS (SELECT word, tag, count(*) AS c FROM r WHERE tag IS NOT NULL AND length(word) > 0 GROUP BY word, tag),
lex AS (SELECT word, first(tag ORDER BY c DESC, tag ASC) AS tag FROM n GROUP BY word),
t AS (SELECT DISTINCT * FROM tagged_tokens),
g AS (SELECT token, upper(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM t WHERE tag IS NOT NULL)
SELECT g.tag, count(*) AS tokens, count(lex.tag) AS known,
       CAST(coalesce(sum(CASE WHEN lex.tag = g.tag THEN 1 ELSE 0 END), 0) AS BIGINT) AS agree
FROM g LEFT JOIN lex ON lower(g.token) = lex.word GROUP BY g.tag
