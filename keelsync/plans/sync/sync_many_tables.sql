WITH sources AS (
    SELECT 'src_events' AS name, event_id AS id, updated_ts AS changed FROM src_events
    UNION ALL
    SELECT 'orders', o_orderkey, o_orderdate FROM orders
    UNION ALL
    SELECT 'events', event_id, ts FROM events
), profiles AS (
    SELECT table_name, count(name) AS source_rows, count(changed) AS placed_rows,
           count(DISTINCT id) FILTER (changed IS NOT NULL) = placed_rows AS is_keyed,
           max(changed) AS last_changed,
           last(id ORDER BY changed, id) FILTER (changed IS NOT NULL) AS last_id
    FROM (VALUES ('src_events'), ('orders'), ('events')) names(table_name)
    LEFT JOIN sources ON name = table_name
    GROUP BY table_name
)
SELECT table_name, source_rows, source_rows - placed_rows AS set_aside_rows,
       if(is_keyed, placed_rows, 0) AS stored_rows,
       if(is_keyed, 'loaded', 'refused') AS status,
       if(is_keyed, last_changed, NULL) AS cursor_watermark,
       if(is_keyed, last_id, NULL) AS cursor_key,
       0::BIGINT AS second_run_rows
FROM profiles
