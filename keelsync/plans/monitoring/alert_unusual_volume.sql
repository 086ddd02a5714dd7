WITH loads AS (
    SELECT attempt_id, job_name, run_ts, loaded_rows, list(loaded_rows) OVER (
        PARTITION BY job_name ORDER BY run_ts, attempt_id ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM task_attempts
    WHERE task_name = 'load' AND outcome = 'success' AND loaded_rows IS NOT NULL
), centred AS (
    SELECT *, (len(history) + 1) // 2 AS middle, list_sort(history)[middle] AS usual_rows
    FROM loads WHERE len(history) >= 12
)
SELECT attempt_id, job_name, run_ts, loaded_rows, usual_rows,
       list_sort([abs(earlier - usual_rows) FOR earlier IN history])[middle] AS usual_spread
FROM centred
WHERE abs(loaded_rows - usual_rows) > 5 * greatest(usual_spread, 1)
