SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT lineitem) AS distinct_rows
FROM lineitem
GROUP BY ALL
HAVING count(*) > 1
