-- uses: main_cursor
SELECT *,
       (SELECT cursor_watermark FROM main_cursor) AS cursor_watermark,
       (SELECT cursor_key FROM main_cursor) AS cursor_key
FROM dst_events
