WITH sizes AS (
    SELECT batch_id, count(*) AS batch_rows FROM event_feed GROUP BY batch_id
), last_rows AS (
    SELECT batch_id, updated_ts AS cursor_watermark, event_id AS cursor_key
    FROM event_feed
    WHERE updated_ts IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_ts DESC, event_id DESC) = 1
)
SELECT * FROM sizes LEFT JOIN last_rows USING (batch_id)
