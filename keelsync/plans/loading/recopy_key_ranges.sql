WITH differing AS (
    SELECT * EXCLUDE (client_id) FROM src_events
    EXCEPT
    SELECT * EXCLUDE (review_note) FROM dst_events
)
SELECT s.*, d.review_note, if(d.event_id IS NULL, 'inserted', 'updated') AS action
FROM differing s LEFT JOIN dst_events d ON d.event_id = s.event_id
