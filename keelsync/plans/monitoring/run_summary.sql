SELECT job_name, run_ts, count(*) AS tries, count(*) FILTER (try_number > 1) AS retries,
       last(loaded_rows ORDER BY started_ts, attempt_id)
           FILTER (task_name = 'load' AND outcome = 'success') AS loaded_rows,
       date_diff('microsecond', min(started_ts), max(ended_ts)) / 1e6 AS duration_seconds,
       CASE WHEN bool_or(task_name = 'save' AND outcome = 'success') THEN 'committed'
            WHEN bool_or(outcome = 'running') THEN 'running' ELSE 'failed' END AS status
FROM task_attempts
GROUP BY job_name, run_ts
