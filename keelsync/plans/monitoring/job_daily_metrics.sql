WITH tries AS (
    SELECT *, task_name = 'load' AND outcome = 'success' AS is_good_load,
           if(is_good_load, date_diff('microsecond', started_ts, ended_ts) / 1e6, NULL) AS seconds
    FROM task_attempts
)
SELECT job_name, run_ts::DATE AS run_date,
       count(DISTINCT run_ts) AS runs,
       count(DISTINCT run_ts) FILTER (task_name = 'save' AND outcome = 'success') AS committed_runs,
       count(*) FILTER (outcome = 'failed') AS failed_tries,
       coalesce(sum(loaded_rows) FILTER (is_good_load), 0)::BIGINT AS loaded_rows,
       count(*) FILTER (is_good_load AND loaded_rows >= 10000) AS full_batches,
       list(seconds ORDER BY seconds NULLS LAST)[(95 * count(seconds) + 99) // 100]
           AS p95_load_seconds
FROM tries
GROUP BY job_name, run_date
