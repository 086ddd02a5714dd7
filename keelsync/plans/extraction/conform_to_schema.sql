-- uses: typed_lines
SELECT line_id, is_object, event_id, event_ts, payload, updated_ts,
       (given_values - list_count([event_id::TEXT, event_ts::TEXT, payload, updated_ts::TEXT]))
           ::INTEGER AS bad_values
FROM typed_lines
