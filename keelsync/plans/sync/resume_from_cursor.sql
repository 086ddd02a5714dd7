-- uses: backlog
SELECT * EXCLUDE (place) FROM backlog WHERE place BETWEEN 10001 AND 20000
