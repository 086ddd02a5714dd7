WITH backed AS (
    SELECT commit_id, c.job_name, c.run_ts, saved_ts,
           CASE WHEN c.run_ts IS NULL THEN 'manual'
                WHEN count(*) FILTER (task_name = 'load') = 0 THEN 'no_load'
                WHEN count(*) FILTER (task_name = 'check') = 0 THEN 'no_check' END AS reason
    FROM cursor_commits c
    LEFT JOIN task_attempts t
      ON t.job_name = c.job_name AND t.run_ts = c.run_ts
     AND outcome = 'success' AND ended_ts <= saved_ts
    GROUP BY commit_id, c.job_name, c.run_ts, saved_ts
)
SELECT * FROM backed WHERE reason IS NOT NULL
