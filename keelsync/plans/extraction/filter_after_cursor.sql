-- uses: backlog
SELECT * EXCLUDE (place), updated_ts::DATE AS updated_date FROM backlog
