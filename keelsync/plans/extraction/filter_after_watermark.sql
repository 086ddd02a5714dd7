SELECT event_id, event_ts, payload, updated_ts
FROM src_events
WHERE NOT EXISTS (
    FROM sync_cursors WHERE job_name = 'watermark_only' AND last_watermark >= updated_ts
)
