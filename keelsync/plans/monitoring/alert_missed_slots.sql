SELECT job_name, run_ts AS last_run_ts,
       lead(run_ts) OVER (PARTITION BY job_name ORDER BY run_ts) AS next_run_ts,
       coalesce(
           date_diff('microsecond', run_ts, next_run_ts) // 1200000000 - 1,
           date_diff('microsecond', run_ts, max(run_ts) OVER ()) // 1200000000
       ) AS missed_slots
FROM (SELECT DISTINCT job_name, run_ts FROM task_attempts)
QUALIFY missed_slots > 0
