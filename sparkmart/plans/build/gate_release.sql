SELECT
    coalesce(results.model, 'all') AS model,
    count(*) AS total_tests,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'fail') AS failed,
    count(*) FILTER (status = 'warn') AS warnings,
    CASE WHEN failed > 0 THEN 'ERROR' WHEN warnings > 0 THEN 'WARNING' ELSE 'INFO' END AS level,
    max(failed) OVER () = 0 AS release_allowed
FROM {{model_test_results}} AS results
GROUP BY ROLLUP (results.model)
