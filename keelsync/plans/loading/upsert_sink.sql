WITH accepted AS (
    SELECT batch_id FROM event_feed
    GROUP BY batch_id
    HAVING count(*)
        = least(count(DISTINCT event_id), count(event_ts), count(payload), count(updated_ts))
), last_rows AS (
    FROM event_feed SEMI JOIN accepted USING (batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY event_id)
)
SELECT event_id, b.event_ts, b.payload, b.updated_ts, d.review_note, batch_id AS last_batch_id
FROM last_rows b LEFT JOIN dst_events d USING (event_id)
UNION ALL
SELECT *, NULL FROM dst_events ANTI JOIN last_rows USING (event_id)
