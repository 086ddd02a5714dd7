-- uses: payload_fields
WITH kinds AS (
    SELECT name AS field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS value_kind,
           count(*) AS event_count, min(updated_ts) AS first_seen, max(updated_ts) AS last_seen
    FROM payload_fields
    GROUP BY ALL
)
SELECT *, count(*) FILTER (value_kind <> 'null') OVER (PARTITION BY field_name) > 1 AS is_mixed
FROM kinds
