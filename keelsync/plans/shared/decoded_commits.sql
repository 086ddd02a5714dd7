WITH objects AS (
    SELECT *, CASE WHEN try(json_type(cursor_json)) = 'OBJECT' THEN cursor_json END AS object
    FROM cursor_commits
), fields AS (
    SELECT commit_id, f.key AS name, f.type AS kind, f.value ->> '$' AS text,
           CASE WHEN name = 'last_watermark' AND text NOT LIKE '0000%' AND regexp_full_match(
               text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
           ) THEN try_cast(text AS TIMESTAMP) END AS moment,
           CASE WHEN name = 'last_key' AND kind IN ('BIGINT', 'UBIGINT')
                THEN try_cast(text AS BIGINT) END AS number
    FROM objects, LATERAL json_each(object) f
    WHERE f.key IN ('last_watermark', 'last_key')
    QUALIFY row_number() OVER (PARTITION BY commit_id, f.key ORDER BY f.id DESC) = 1
)
-- Each commit with its cursor, which is null unless the text is readable.
SELECT commit_id, job_name, saved_ts,
       object IS NOT NULL
           AND count(*) FILTER (kind <> 'NULL') = count(moment) + count(number) AS is_readable,
       CASE WHEN is_readable THEN max(moment) END AS last_watermark,
       CASE WHEN is_readable THEN max(number) END AS last_key
FROM objects LEFT JOIN fields USING (commit_id)
GROUP BY commit_id, job_name, saved_ts, object
