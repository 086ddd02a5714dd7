-- uses: batch
SELECT * EXCLUDE (place) FROM batch
