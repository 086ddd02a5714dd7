-- uses: decoded_commits
WITH own AS (
    FROM decoded_commits
    WHERE job_name = 'main' AND last_watermark IS NOT NULL AND last_key IS NOT NULL
)
SELECT event_id, updated_ts, commit_id, saved_ts,
       date_diff('microsecond', updated_ts, saved_ts) / 1e6 AS lag_seconds
FROM dst_events
LEFT JOIN own
  ON last_watermark > updated_ts OR (last_watermark = updated_ts AND last_key >= event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY saved_ts, commit_id) = 1
