-- uses: event_version_history
SELECT * FROM event_version_history
WHERE valid_from <= TIMESTAMP '2026-03-16'
QUALIFY version_no = max(version_no) OVER (PARTITION BY event_id)
