SELECT s.event_id, s.event_ts, s.payload, s.updated_ts, d.review_note, false AS is_deleted,
       CASE WHEN d.event_id IS NULL THEN 'inserted'
            WHEN d.event_ts = s.event_ts AND d.payload = s.payload
                 AND d.updated_ts = s.updated_ts THEN 'unchanged'
            ELSE 'updated' END AS action
FROM src_events s LEFT JOIN dst_events d ON d.event_id = s.event_id
UNION ALL
SELECT *, true, 'deleted' FROM dst_events ANTI JOIN src_events USING (event_id)
