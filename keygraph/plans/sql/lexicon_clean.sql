-- One tag per lexicon word: the tag on most rows, ties to the smallest.
WITH r AS (SELECT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word,
                  upper(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM lexicon),
n AS (SELECT word, tag, count(*) AS c FROM r WHERE tag IS NOT NULL AND length(word) > 0 GROUP BY word, tag)
SELECT word, first(tag ORDER BY c DESC, tag ASC) AS tag, CAST(count(*) AS INTEGER) AS tags FROM n GROUP BY word
