-- uses: typed_lines
WITH newest AS (
    FROM typed_lines
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
      AND payload IS NOT NULL AND updated_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_ts DESC, line_id DESC) = 1
)
SELECT event_id, n.event_ts, n.payload, n.updated_ts, d.review_note, line_id
FROM newest n LEFT JOIN dst_events d USING (event_id)
UNION ALL
SELECT *, NULL FROM dst_events ANTI JOIN newest USING (event_id)
