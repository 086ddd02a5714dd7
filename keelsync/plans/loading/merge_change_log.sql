-- uses: backlog
SELECT b.event_id,
       CASE WHEN d.event_id IS NULL THEN 'insert'
            WHEN d.event_ts <> b.event_ts OR d.payload <> b.payload THEN 'update'
            WHEN d.updated_ts <> b.updated_ts THEN 'touch'
            ELSE 'none' END AS change_kind,
       d.event_ts AS old_event_ts, d.payload AS old_payload, d.updated_ts AS old_updated_ts,
       b.event_ts AS new_event_ts, b.payload AS new_payload, b.updated_ts AS new_updated_ts
FROM backlog b LEFT JOIN dst_events d ON d.event_id = b.event_id
