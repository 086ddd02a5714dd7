-- uses: decoded_commits
SELECT job_name, commit_id, last_watermark, last_key,
       date_diff('microsecond', last_watermark, max(saved_ts) OVER ()) / 1e6 AS lag_seconds,
       CASE WHEN NOT is_readable THEN 'corrupt'
            WHEN last_watermark IS NULL THEN 'unset'
            WHEN lag_seconds > 3600 THEN 'stale' ELSE 'fresh' END AS status
FROM decoded_commits
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY saved_ts DESC, commit_id DESC) = 1
