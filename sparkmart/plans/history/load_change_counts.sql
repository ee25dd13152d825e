SELECT
    load_id,
    count(*) FILTER (number = 1) AS new_breeds,
    count(*) FILTER (len(changed_fields) > 0) AS changed_breeds,
    count(*) - new_breeds - changed_breeds AS unchanged_breeds,
    (sum(new_breeds) OVER (ORDER BY load_id))::BIGINT AS known_breeds
FROM {{states_per_load}}
GROUP BY load_id
