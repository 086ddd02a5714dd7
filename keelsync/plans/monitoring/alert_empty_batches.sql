WITH loads AS (
    SELECT *, lead(attempt_id) OVER by_run IS NULL AS is_last,
           count(*) FILTER (loaded_rows <> 0) OVER by_run AS filled_loads
    FROM task_attempts
    WHERE task_name = 'load' AND outcome = 'success' AND loaded_rows IS NOT NULL
    WINDOW by_run AS (PARTITION BY job_name ORDER BY run_ts, attempt_id)
)
SELECT job_name, first(attempt_id ORDER BY run_ts, attempt_id) AS first_attempt_id,
       count(*) AS empty_loads, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       bool_or(is_last) AS is_open
FROM loads
WHERE loaded_rows = 0
GROUP BY job_name, filled_loads
HAVING empty_loads >= 3
