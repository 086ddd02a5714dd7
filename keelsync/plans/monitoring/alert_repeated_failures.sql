WITH tries AS (
    SELECT *, lead(started_ts) OVER by_start AS next_ts,
           count(*) FILTER (outcome = 'success') OVER by_start AS successes
    FROM task_attempts
    WHERE outcome IN ('success', 'failed')
    WINDOW by_start AS (PARTITION BY job_name ORDER BY started_ts, attempt_id)
)
SELECT job_name, first(attempt_id ORDER BY started_ts, attempt_id) AS first_attempt_id,
       count(*) AS failed_tries, min(started_ts) AS first_ts, max(started_ts) AS last_ts,
       last(error_text ORDER BY started_ts, attempt_id) AS last_error,
       last(next_ts ORDER BY started_ts, attempt_id) AS recovered_ts
FROM tries
WHERE outcome = 'failed'
GROUP BY job_name, successes
HAVING failed_tries >= 3
