-- uses: main_cursor
-- The source rows after the main job's cursor, numbered in cursor order.
SELECT event_id, event_ts, payload, updated_ts,
       row_number() OVER (ORDER BY updated_ts, event_id) AS place
FROM src_events
JOIN main_cursor
  ON cursor_watermark IS NULL
  OR updated_ts > cursor_watermark
  OR (updated_ts = cursor_watermark AND event_id > cursor_key)
