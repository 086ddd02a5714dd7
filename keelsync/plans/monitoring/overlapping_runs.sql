WITH runs AS (
    SELECT job_name, run_ts, min(started_ts) AS run_start,
           max(coalesce(ended_ts, started_ts)) AS run_end
    FROM task_attempts GROUP BY ALL
)
SELECT *, max(run_end) OVER (
    PARTITION BY job_name ORDER BY run_start, run_ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS busy_until
FROM runs
QUALIFY run_start < busy_until
