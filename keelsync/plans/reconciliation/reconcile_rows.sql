-- uses: backlog
SELECT event_id,
       CASE WHEN d.updated_ts IS NULL THEN 'missing'
            WHEN s.updated_ts IS NULL THEN 'extra' ELSE 'changed' END AS difference,
       s.updated_ts AS source_updated_ts,
       d.updated_ts AS destination_updated_ts,
       s.payload <> d.payload AS payload_differs,
       event_id IN (SELECT event_id FROM backlog) AS will_heal
FROM src_events s FULL JOIN dst_events d USING (event_id)
WHERE (s.event_ts = d.event_ts AND s.payload = d.payload AND s.updated_ts = d.updated_ts)
    IS NOT TRUE
