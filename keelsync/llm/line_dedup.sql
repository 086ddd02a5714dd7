WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_no, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT doc_id, row_no, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM texts
), keyed AS (
    SELECT *, translate(trim(line, E' \t\n\f\r' || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, (length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key)) IS TRUE AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
