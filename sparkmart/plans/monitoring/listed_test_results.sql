-- One row per entry of each run's result file.
SELECT * EXCLUDE (results), generate_subscripts(results, 1) AS place, unnest(results, recursive := true) FROM test_runs
