SELECT event_id & -128 AS range_start,
       count(s.updated_ts) AS source_rows,
       count(d.updated_ts) AS destination_rows,
       bool_and(s.updated_ts IS NOT NULL AND d.updated_ts IS NOT NULL) AS keys_match,
       bool_and(
           (s.event_ts = d.event_ts AND s.payload = d.payload AND s.updated_ts = d.updated_ts)
               IS TRUE
       ) AS rows_match
FROM src_events s FULL JOIN dst_events d USING (event_id)
GROUP BY ALL
