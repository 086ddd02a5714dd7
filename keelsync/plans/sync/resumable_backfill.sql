SELECT updated_ts::DATE AS updated_date,
       if(row_number() OVER (ORDER BY updated_ts::DATE) <= count(*) OVER () // 2, 1, 2) AS attempt,
       count(*) AS stored_rows,
       sum(strlen(payload))::BIGINT AS payload_bytes,
       max(updated_ts) AS cursor_watermark,
       last(event_id ORDER BY updated_ts, event_id) AS cursor_key
FROM src_events
GROUP BY updated_ts::DATE
