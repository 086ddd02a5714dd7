WITH neighbours AS (
    SELECT event_id AS below, lead(event_id) OVER (ORDER BY event_id) AS above FROM dst_events
    QUALIFY above::HUGEINT - below > 1
)
SELECT below + 1 AS gap_start, above - 1 AS gap_end, count(event_id) AS source_rows
FROM neighbours LEFT JOIN src_events ON event_id > below AND event_id < above
GROUP BY ALL
