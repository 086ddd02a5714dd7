-- uses: batch, cursor_steps
WITH merged AS (
    SELECT event_id, b.event_ts, b.payload, b.updated_ts, d.review_note, true AS in_batch
    FROM batch b LEFT JOIN dst_events d USING (event_id)
    UNION ALL
    SELECT *, false FROM dst_events ANTI JOIN batch USING (event_id)
)
SELECT * EXCLUDE (place) FROM merged JOIN cursor_steps ON place = (SELECT count(*) FROM batch)
