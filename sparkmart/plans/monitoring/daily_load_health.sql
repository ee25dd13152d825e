WITH runs AS (
    SELECT *, started_at::DATE AS day, (SELECT count(*) FROM breed_raw WHERE _dlt_load_id = load_id) AS size
    FROM load_runs
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM runs
)
SELECT
    day,
    count(load_id) AS runs,
    count(*) FILTER (status = 'success') AS successful_runs,
    count(*) FILTER (finished_at > started_at + INTERVAL 30 SECOND) AS slow_runs,
    coalesce(sum(size) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
    (day - (SELECT max(good.day) FROM runs AS good WHERE good.status = 'success' AND good.day <= calendar.day))::INTEGER
        AS days_stale
FROM calendar LEFT JOIN runs USING (day)
GROUP BY calendar.day
