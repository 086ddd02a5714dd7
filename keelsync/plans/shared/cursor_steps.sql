-- uses: main_cursor, backlog
-- The main job's cursor once it has loaded the first `place` rows of its backlog.
SELECT 0 AS place, cursor_watermark, cursor_key FROM main_cursor
UNION ALL
SELECT place, updated_ts, event_id FROM backlog
