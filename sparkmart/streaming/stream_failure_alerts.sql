WITH RECURSIVE errors AS (
    SELECT DISTINCT ON (entry_id) * FROM service_logs WHERE resource_type = 'global' AND severity = 'ERROR'
), matches AS (
    SELECT 'test_failures' AS policy, 3600 AS period, * FROM errors
    WHERE component = 'data-tests' AND summary.failed > 0
    UNION ALL
    SELECT 'run_failures', 1800, * FROM errors WHERE component IN ('data-tests', 'ingestion')
), entries AS (
    SELECT
        policy, period, deployment_id, entry_id, logged_at,
        row_number() OVER (PARTITION BY policy, deployment_id ORDER BY logged_at, entry_id) AS number,
        count(*) OVER (PARTITION BY policy, deployment_id) AS total
    FROM matches
), notifications AS (
    SELECT * FROM entries WHERE number = 1
    UNION ALL
    SELECT later.*
    FROM notifications AS sent JOIN entries AS later USING (policy, deployment_id)
    WHERE later.logged_at >= sent.logged_at + to_seconds(sent.period)
    QUALIFY later.number = min(later.number) OVER (PARTITION BY later.policy, later.deployment_id)
)
SELECT
    policy, deployment_id, entry_id, logged_at,
    coalesce(lead(number) OVER (PARTITION BY policy, deployment_id ORDER BY number) - 1, total) - number AS suppressed
FROM notifications
