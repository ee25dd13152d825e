WITH counts AS (
    SELECT
        run_id,
        count(place) AS total_tests,
        count(*) FILTER (status = 'pass') AS passed,
        count(*) FILTER (status = 'fail') AS failed,
        count(*) FILTER (status = 'warn') AS warnings,
        coalesce(list(unique_id ORDER BY place) FILTER (status = 'fail'), []) AS failed_tests,
        coalesce(list(unique_id ORDER BY place) FILTER (status = 'warn'), []) AS warned_tests
    FROM test_runs LEFT JOIN {{listed_test_results}} USING (run_id)
    WHERE results IS NOT NULL
    GROUP BY ALL
)
SELECT
    run_id, total_tests, passed, failed, warnings,
    total_tests - passed - failed - warnings AS other,
    CASE WHEN failed > 0 THEN 'ERROR' WHEN warnings > 0 OR results IS NULL THEN 'WARNING' ELSE 'INFO' END AS level,
    if(failed > 0, 1, 0) AS exit_code,
    failed_tests, warned_tests
FROM test_runs LEFT JOIN counts USING (run_id)
