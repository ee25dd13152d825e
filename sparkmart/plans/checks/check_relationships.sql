WITH children AS (
    SELECT 'l_orderkey' AS name, l_orderkey::VARCHAR AS key FROM lineitem
    UNION ALL SELECT 'l_partkey', l_partkey::VARCHAR FROM lineitem
    UNION ALL SELECT 'o_custkey', o_custkey::VARCHAR FROM orders
    UNION ALL SELECT 'doc_id', doc_id::VARCHAR FROM labels
    UNION ALL SELECT '_dlt_load_id', _dlt_load_id FROM breed_raw
), parents AS (
    SELECT 'l_orderkey' AS name, o_orderkey::VARCHAR AS key FROM orders
    UNION ALL SELECT 'l_partkey', p_partkey::VARCHAR FROM part
    UNION ALL SELECT 'o_custkey', c_custkey::VARCHAR FROM customer
    UNION ALL SELECT 'doc_id', doc_id::VARCHAR FROM documents
    UNION ALL SELECT '_dlt_load_id', load_id FROM load_runs
), counts AS (
    SELECT
        relationship,
        (SELECT count(key) FROM children WHERE name = relationship) AS child_rows,
        (SELECT count(key) FROM children ANTI JOIN parents USING (name, key) WHERE name = relationship) AS orphan_rows,
        (SELECT count(DISTINCT key) FROM children ANTI JOIN parents USING (name, key) WHERE name = relationship)
            AS orphan_keys,
        (SELECT count(*) FROM parents WHERE name = relationship) AS parent_rows,
        (SELECT count(*) FROM parents SEMI JOIN children USING (name, key) WHERE name = relationship) AS covered_parents
    FROM (SELECT unnest(['l_orderkey', 'l_partkey', 'o_custkey', 'doc_id', '_dlt_load_id']) AS relationship)
)
SELECT *, CASE WHEN orphan_rows > 0 THEN 'fail' WHEN covered_parents < 0.8 * parent_rows THEN 'warn' ELSE 'pass' END
    AS status
FROM counts
