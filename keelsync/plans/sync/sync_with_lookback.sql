-- uses: main_cursor, backlog
WITH loaded AS (
    SELECT event_id, s.event_ts, s.payload, s.updated_ts, d.review_note,
           CASE WHEN b.place IS NOT NULL THEN 'backlog'
                WHEN d.event_ts = s.event_ts AND d.payload = s.payload
                     AND d.updated_ts = s.updated_ts THEN 'reread'
                ELSE 'recovered' END AS action
    FROM src_events s
    LEFT JOIN backlog b USING (event_id)
    LEFT JOIN dst_events d USING (event_id)
    WHERE b.place IS NOT NULL
       OR s.updated_ts >= (SELECT cursor_watermark - INTERVAL 24 HOURS FROM main_cursor)
)
SELECT * FROM loaded
UNION ALL
SELECT *, 'kept' FROM dst_events ANTI JOIN loaded USING (event_id)
