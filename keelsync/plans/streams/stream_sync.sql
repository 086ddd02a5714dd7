-- uses: caught_up, cursor_steps
SELECT * EXCLUDE (in_batch, place)
FROM caught_up JOIN cursor_steps ON place = (SELECT max(place) FROM cursor_steps)
