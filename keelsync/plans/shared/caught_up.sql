-- uses: backlog
-- The destination merged with the whole backlog.
SELECT event_id, b.event_ts, b.payload, b.updated_ts, d.review_note, true AS in_batch
FROM backlog b LEFT JOIN dst_events d USING (event_id)
UNION ALL
SELECT *, false FROM dst_events ANTI JOIN backlog USING (event_id)
