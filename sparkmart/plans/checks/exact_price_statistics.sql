SELECT
    l_returnflag,
    count(*) AS row_count,
    count(price) AS value_count,
    count(DISTINCT price) AS distinct_values,
    avg(price) AS mean,
    median(price) AS median
FROM (SELECT l_returnflag, if(isfinite(l_extendedprice), l_extendedprice, NULL) AS price FROM lineitem)
GROUP BY ALL
