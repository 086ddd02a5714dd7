-- uses: decoded_commits
WITH ranked AS (
    SELECT *, dense_rank() OVER (
        ORDER BY last_watermark NULLS FIRST, if(last_watermark IS NULL, NULL, last_key) NULLS LAST
    ) AS height
    FROM decoded_commits
)
SELECT commit_id, job_name, last_watermark, last_key,
       CASE WHEN NOT is_readable THEN 'corrupt'
            WHEN lag(height) OVER by_time IS NULL THEN 'first'
            WHEN height > lag(height) OVER by_time THEN 'forward'
            WHEN height < lag(height) OVER by_time THEN 'back' ELSE 'same' END AS movement
FROM ranked
WINDOW by_time AS (PARTITION BY job_name, is_readable ORDER BY saved_ts, commit_id)
