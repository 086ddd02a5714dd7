WITH loads AS (
    SELECT *, time_bucket(INTERVAL 20 MINUTES, loaded_ts) AS window_start FROM replica_events
), flagged AS (
    SELECT *,
           count(*) OVER (PARTITION BY event_id, window_start) > 1 AS is_repeated,
           min(window_start) OVER (PARTITION BY event_id) < window_start AS is_reloaded
    FROM loads
)
SELECT window_start, count(*) AS loaded_rows,
       count(DISTINCT event_id) FILTER (is_repeated) AS repeated_keys,
       count(DISTINCT event_id) FILTER (is_reloaded) AS reloaded_keys,
       count(*) FILTER (event_id IS NULL OR updated_ts IS NULL) AS null_rows
FROM flagged
GROUP BY window_start
