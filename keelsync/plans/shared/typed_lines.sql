-- uses: export_objects, export_fields
WITH given AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?[0-9]+')
                THEN try_cast(text AS BIGINT) END AS number,
           CASE WHEN kind = 'VARCHAR' AND text NOT LIKE '0000%' AND regexp_full_match(
               text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
           ) THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM export_fields
    WHERE kind <> 'NULL' AND name IN ('event_id', 'event_ts', 'payload', 'updated_ts')
)
-- Each export line in the declared types, with the number of declared values that it gives.
SELECT line_id, file_name, object IS NOT NULL AS is_object, count(name) AS given_values,
       max(number) FILTER (name = 'event_id') AS event_id,
       max(moment) FILTER (name = 'event_ts') AS event_ts,
       max(if(kind = 'BOOLEAN', if(text = 'true', '1', '0'), text))
           FILTER (name = 'payload') AS payload,
       max(moment) FILTER (name = 'updated_ts') AS updated_ts
FROM export_objects LEFT JOIN given USING (line_id)
GROUP BY ALL
