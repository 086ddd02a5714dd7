SELECT job_name, run_ts, task_name, count(*) AS tries,
       date_diff('microsecond', min(started_ts), max(coalesce(ended_ts, started_ts))) / 1e6
           AS window_seconds,
       last(outcome ORDER BY try_number, attempt_id) AS last_outcome,
       (last_outcome = 'failed' AND max(try_number) >= 13) IS TRUE AS is_exhausted
FROM task_attempts
GROUP BY job_name, run_ts, task_name
HAVING tries >= 2 AND window_seconds > 7200
