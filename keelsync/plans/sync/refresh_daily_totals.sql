-- uses: caught_up
WITH states AS (
    SELECT true AS is_now, event_id, event_ts, payload FROM caught_up
    UNION ALL
    SELECT false, event_id, event_ts, payload FROM dst_events
), fields AS (
    SELECT is_now, event_id, f.key AS name, f.type AS kind, f.value ->> '$' AS text
    FROM states,
         LATERAL json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) f
    QUALIFY row_number() OVER (PARTITION BY is_now, event_id, f.key ORDER BY f.id DESC) = 1
), typed AS (
    SELECT is_now, event_id, event_ts::DATE AS event_date,
           max(text) FILTER (name = 'type' AND kind = 'VARCHAR') AS event_type,
           max(CASE WHEN abs(try_cast(text AS DECIMAL(38, 20))) < 1000000000
                    THEN try_cast(text AS DECIMAL(20, 2)) END)
               FILTER (name = 'amount' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS amount
    FROM states LEFT JOIN fields USING (is_now, event_id)
    GROUP BY ALL
)
SELECT event_date, event_type, count(*) FILTER (is_now) AS event_count,
       event_count - count(*) FILTER (NOT is_now) AS count_change,
       coalesce(sum(amount) FILTER (is_now), 0)::DECIMAL(20, 2) AS amount_total
FROM typed
GROUP BY event_date, event_type
HAVING event_count > 0
