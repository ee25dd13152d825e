SELECT
    coalesce(_dlt_load_id, runs.load_id) AS load_id,
    count(_dlt_id) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    count(_dlt_id) - count(id) AS null_id_rows,
    count(_dlt_id) - count(DISTINCT _dlt_id) AS repeated_rows,
    runs.load_id IS NOT NULL AS logged,
    status,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM breed_raw FULL JOIN load_runs AS runs ON runs.load_id = _dlt_load_id
GROUP BY ALL
