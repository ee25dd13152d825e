WITH observations AS (
    SELECT deployment_id, target, unique_id, finished_at, run_id, bool_or(status = 'fail') AS failed
    FROM {{listed_test_results}}
    WHERE unique_id IS NOT NULL AND status IN ('pass', 'warn', 'fail')
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER in_order AS number, failed != lag(failed) OVER in_order AS flipped
    FROM observations
    WINDOW in_order AS (PARTITION BY deployment_id, target, unique_id ORDER BY finished_at, run_id)
), streaks AS (
    SELECT *, number - max(if(failed, 0, number)) OVER (PARTITION BY deployment_id, target, unique_id ORDER BY number)
        AS streak
    FROM numbered
)
SELECT
    deployment_id, target, unique_id,
    count(*) AS runs,
    count(*) FILTER (failed) AS failed_runs,
    count(*) FILTER (flipped) AS flips,
    max(streak) AS longest_streak,
    arg_max(streak, number) AS current_streak,
    max(finished_at) FILTER (failed) AS last_failed_at
FROM streaks
GROUP BY ALL
HAVING failed_runs > 0
