-- uses: batch, cursor_steps
SELECT place AS loaded_rows,
       (SELECT count(*) FROM dst_events FULL JOIN batch USING (event_id)) AS destination_rows,
       cursor_watermark, cursor_key
FROM cursor_steps
WHERE place = (SELECT count(*) FROM batch)
