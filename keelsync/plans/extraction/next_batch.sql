SELECT job_name,
       row_number() OVER (PARTITION BY job_name ORDER BY updated_ts, event_id)::INTEGER AS row_no,
       event_id, event_ts, payload, updated_ts
FROM sync_cursors
JOIN src_events
  ON last_watermark IS NULL
  OR updated_ts > last_watermark
  OR (updated_ts = last_watermark AND event_id > last_key)
QUALIFY row_no <= 10000
