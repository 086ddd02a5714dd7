WITH sides AS (
    SELECT 'source' AS side, * EXCLUDE (client_id) FROM src_events
    UNION ALL
    SELECT 'destination', * EXCLUDE (review_note) FROM dst_events
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY updated_ts, event_id) AS row_no,
       * EXCLUDE (side)
FROM sides
ORDER BY side, row_no
