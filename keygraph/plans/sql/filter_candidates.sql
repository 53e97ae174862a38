-- Candidate sequence of singular nouns and plain adjectives per document.
WITH t AS (SELECT DISTINCT * FROM tagged_tokens),
f AS (SELECT * FROM t WHERE upper(regexp_replace(tag, '^\s+|\s+$', '', 'g')) IN ('NN', 'JJ')),
s AS (SELECT doc_id, token AS word, row_number() OVER (PARTITION BY doc_id ORDER BY line_no, tok_no) - 1 AS p FROM f)
SELECT doc_id, CAST(p AS INTEGER) AS pos, word FROM s
