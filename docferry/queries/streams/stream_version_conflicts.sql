WITH deliveries AS (
    SELECT accountId AS account_id, resume_index.version AS stored_version,
           CASE WHEN esDocument IS NOT NULL AND updates.version >= 0
                THEN updates.version END AS sent,
           greatest(stored_version, max(sent) OVER (
               PARTITION BY accountId ORDER BY update_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS prior_version
    FROM account_updates AS updates LEFT JOIN resume_index ON _id = accountId
    WHERE accountId IS NOT NULL
)
SELECT account_id, max(greatest(stored_version, sent)) AS current_version,
       count(sent) FILTER (prior_version IS NULL OR sent > prior_version) AS docs_indexed,
       count(*) FILTER (sent <= prior_version) AS version_conflicts,
       count(*) FILTER (sent IS NULL) AS docs_failed
FROM deliveries
GROUP BY account_id
