-- The main job's cursor: always one row, with nulls if the job has none.
SELECT max(last_watermark) AS cursor_watermark, max(last_key) AS cursor_key
FROM sync_cursors
WHERE job_name = 'main'
