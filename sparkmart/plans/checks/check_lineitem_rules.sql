WITH counts AS (
    SELECT
        [count(*), count(*) - count(l_shipdate)] AS shipdate_not_null,
        [count(*), count(*) FILTER (l_returnflag NOT IN ('A', 'N', 'R'))] AS flag_accepted,
        [count(*), count(*) FILTER (length(l_linestatus) != 1)] AS status_length,
        [count(*), count(*) FILTER (l_quantity < 1 OR l_quantity > 50)] AS quantity_between,
        [
            count(*) FILTER (l_returnflag = 'R'),
            count(*) FILTER (l_returnflag = 'R' AND (l_discount <= 0 OR l_discount >= 0.1))
        ] AS return_discount_strict,
        [count(*), count(*) FILTER (l_discount < l_tax)] AS discount_ge_tax,
        [count(*), count(*) FILTER (l_extendedprice / nullif(l_quantity, 0) > 20000)] AS unit_price
    FROM lineitem
)
SELECT
    test_id,
    if(test_id IN ('discount_ge_tax', 'unit_price'), 'warn', 'error') AS severity,
    pair[1] AS checked,
    pair[2] AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts UNPIVOT (pair FOR test_id IN (COLUMNS(*)))
