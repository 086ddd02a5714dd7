SELECT attempt_id, job_name, run_ts, ended_ts, loaded_rows
FROM task_attempts t
WHERE task_name = 'load' AND outcome = 'success' AND ended_ts IS NOT NULL
  AND NOT EXISTS (
      FROM cursor_commits c
      WHERE c.job_name = t.job_name AND c.run_ts = t.run_ts
        AND saved_ts BETWEEN ended_ts AND ended_ts + INTERVAL 20 MINUTES
  )
