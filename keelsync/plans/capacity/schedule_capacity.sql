WITH RECURSIVE arrivals AS (
    SELECT time_bucket(INTERVAL 20 MINUTES, updated_ts) + INTERVAL 20 MINUTES AS due,
           count(*) AS arrived
    FROM src_events GROUP BY due
), polls(poll_ts, new_rows, queue) AS (
    (SELECT due, arrived, arrived FROM arrivals ORDER BY due LIMIT 1)
    UNION ALL
    SELECT next_ts, coalesce(arrived, 0), waiting + coalesce(arrived, 0)
    FROM (
        SELECT greatest(queue - 10000, 0) AS waiting,
               if(queue > 10000, poll_ts + INTERVAL 20 MINUTES,
                  (SELECT min(due) FROM arrivals WHERE due > poll_ts)) AS next_ts
        FROM polls
    ) LEFT JOIN arrivals ON due = next_ts
    WHERE next_ts IS NOT NULL
)
SELECT poll_ts, new_rows, least(queue, 10000) AS loaded_rows, queue - loaded_rows AS waiting_rows
FROM polls
