-- The feed's records that have all four declared values.
SELECT * FROM event_feed
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
  AND payload IS NOT NULL AND updated_ts IS NOT NULL
