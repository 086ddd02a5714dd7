-- uses: batch
SELECT count(*) AS batch_rows FROM batch
