-- uses: typed_lines
SELECT file_name,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN given_values < 4 THEN 'missing_value'
            WHEN event_id IS NULL THEN 'bad_key'
            WHEN event_ts IS NULL OR updated_ts IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS verdict,
       count(*) AS line_count
FROM typed_lines
GROUP BY ALL
