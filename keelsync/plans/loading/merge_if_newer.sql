-- uses: complete_feed
WITH newest AS (
    FROM complete_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_ts DESC, delivery_id DESC) = 1
), written AS (
    SELECT n.event_id, n.event_ts, n.payload, n.updated_ts, d.review_note,
           if(d.event_id IS NULL, 'inserted', 'updated') AS action
    FROM newest n LEFT JOIN dst_events d ON d.event_id = n.event_id
    WHERE d.event_id IS NULL OR n.updated_ts > d.updated_ts
)
SELECT * FROM written
UNION ALL
SELECT *, if(event_id IN (SELECT event_id FROM newest), 'ignored', 'kept')
FROM dst_events ANTI JOIN written USING (event_id)
