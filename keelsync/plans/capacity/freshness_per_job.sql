SELECT job_name,
       count(event_id) AS pending_rows,
       (pending_rows + 9999) // 10000 AS runs_needed,
       min(updated_ts) AS oldest_pending_ts,
       date_diff('microsecond', last_watermark, (SELECT max(updated_ts) FROM src_events)) / 1e6
           AS lag_seconds
FROM sync_cursors
LEFT JOIN src_events
  ON last_watermark IS NULL
  OR updated_ts > last_watermark
  OR (updated_ts = last_watermark AND event_id > last_key)
GROUP BY job_name, last_watermark
