-- uses: complete_feed
WITH event_seeds AS (
    FROM complete_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id DESC) = 1
), client_seeds AS (
    FROM client_rescores
    WHERE client_id IS NOT NULL AND client_score IS NOT NULL AND time_zone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY rescore_id DESC) = 1
), first_run AS (
    SELECT 'src_events' AS table_name, 1 AS run_no, count(t.event_id) AS rows_before,
           count(*) FILTER (t.event_id IS NULL) AS inserted_rows,
           count(*) FILTER (
               t.event_ts <> s.event_ts OR t.payload <> s.payload OR t.updated_ts <> s.updated_ts
           ) AS changed_rows,
           count(*) AS rows_after
    FROM src_events t FULL JOIN event_seeds s ON s.event_id = t.event_id
    UNION ALL
    SELECT 'scored_clients', 1, count(t.client_id), count(*) FILTER (t.client_id IS NULL),
           count(*) FILTER (t.client_score <> s.client_score OR t.time_zone <> s.time_zone),
           count(*)
    FROM scored_clients t FULL JOIN client_seeds s ON s.client_id = t.client_id
)
SELECT * FROM first_run
UNION ALL
SELECT table_name, 2, rows_after, 0, 0, rows_after FROM first_run
