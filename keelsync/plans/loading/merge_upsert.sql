WITH batch AS (
    FROM event_feed WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id DESC) = 1
)
SELECT b.event_id, b.event_ts, b.payload, b.updated_ts, d.review_note,
       if(d.event_id IS NULL, 'inserted', 'updated') AS action
FROM batch b LEFT JOIN dst_events d ON d.event_id = b.event_id
UNION ALL
SELECT *, 'kept' FROM dst_events ANTI JOIN batch USING (event_id)
