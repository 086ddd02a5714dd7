WITH numbered AS (
    SELECT updated_ts, event_id,
           (row_number() OVER (ORDER BY updated_ts, event_id) + 9999) // 10000 AS batch_no
    FROM src_events
), batches AS (
    SELECT batch_no, count(*) AS batch_rows, max(updated_ts) AS cursor_watermark,
           last(event_id ORDER BY updated_ts, event_id) AS cursor_key
    FROM numbered GROUP BY batch_no
)
SELECT batch_no, batch_rows,
       lag(cursor_watermark) OVER (ORDER BY batch_no) AS from_watermark,
       lag(cursor_key) OVER (ORDER BY batch_no) AS from_key,
       cursor_watermark, cursor_key,
       (SELECT count(*) FROM numbered n
        WHERE n.batch_no > b.batch_no AND n.updated_ts = b.cursor_watermark) AS tied_rows_after
FROM batches b
