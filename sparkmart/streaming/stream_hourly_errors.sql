SELECT
    date_trunc('hour', logged_at) AS window_start,
    component,
    count(*) AS entries,
    count(*) FILTER (severity = 'ERROR') AS errors,
    count(*) FILTER (severity = 'WARNING') AS warnings,
    coalesce(sum(summary.failed), 0)::BIGINT AS failed_tests
FROM (SELECT DISTINCT ON (entry_id) * FROM service_logs)
GROUP BY ALL
