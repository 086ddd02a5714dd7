-- uses: backlog
-- The main job's next batch.
SELECT * FROM backlog WHERE place <= 10000
