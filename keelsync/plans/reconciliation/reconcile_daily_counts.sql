-- uses: backlog
WITH sides AS (
    SELECT event_ts, 'source' AS side FROM src_events
    UNION ALL
    SELECT event_ts, 'destination' FROM dst_events
    UNION ALL
    SELECT event_ts, 'pending' FROM backlog ANTI JOIN dst_events USING (event_id)
)
SELECT event_ts::DATE AS event_date,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'destination') AS destination_rows,
       count(*) FILTER (side = 'pending') AS pending_inserts,
       source_rows - destination_rows - pending_inserts AS unexplained_rows
FROM sides
GROUP BY event_date
