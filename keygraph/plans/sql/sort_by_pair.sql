-- Every lineitem row numbered by discount, then tax (nulls first, NaN last).
SELECT row_number() OVER (ORDER BY l_discount ASC NULLS FIRST, l_tax ASC NULLS FIRST) AS ordinal, l_discount, l_tax
FROM lineitem
