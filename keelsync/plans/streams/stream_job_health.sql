WITH tries AS (
    SELECT *, max(started_ts) FILTER (task_name = 'save' AND outcome = 'success')
        OVER (PARTITION BY job_name) AS last_commit_ts
    FROM task_attempts
)
SELECT job_name, max(started_ts) AS last_try_ts, last_commit_ts,
       count(*) FILTER (
           outcome = 'failed' AND (last_commit_ts IS NULL OR started_ts > last_commit_ts)
       ) AS failures_since,
       failures_since >= 3 AS is_alarmed
FROM tries
GROUP BY job_name, last_commit_ts
