-- uses: decoded_commits, ungated_commits
WITH judged AS (
    SELECT *,
           is_readable AND commit_id NOT IN (
               SELECT commit_id FROM ungated_commits WHERE reason <> 'manual'
           ) AS is_trusted,
           row_number() OVER (PARTITION BY job_name ORDER BY saved_ts DESC, commit_id DESC) - 1
               AS later_commits
    FROM decoded_commits
), chosen AS (
    SELECT DISTINCT ON (job_name) * FROM judged WHERE is_trusted ORDER BY job_name, later_commits
)
SELECT job_name, commit_id, last_watermark, last_key,
       coalesce(later_commits, commits) AS skipped_commits,
       CASE WHEN commit_id IS NULL THEN 'reset'
            WHEN later_commits = 0 THEN 'kept' ELSE 'restored' END AS action
FROM (SELECT job_name, count(*) AS commits FROM cursor_commits GROUP BY job_name)
LEFT JOIN chosen USING (job_name)
