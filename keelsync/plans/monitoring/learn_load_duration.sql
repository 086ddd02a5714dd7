WITH loads AS (
    SELECT job_name, loaded_rows, date_diff('microsecond', started_ts, ended_ts) / 1e6 AS seconds
    FROM task_attempts
    WHERE task_name = 'load' AND outcome = 'success'
      AND loaded_rows IS NOT NULL AND ended_ts IS NOT NULL
)
SELECT job_name, count(*) AS load_count,
       if(count(DISTINCT loaded_rows) > 1, regr_intercept(seconds, loaded_rows), NULL)
           AS overhead_seconds,
       if(count(DISTINCT loaded_rows) > 1, regr_slope(seconds, loaded_rows), NULL)
           AS seconds_per_row,
       overhead_seconds + seconds_per_row * 10000 AS full_batch_seconds
FROM loads
GROUP BY job_name
