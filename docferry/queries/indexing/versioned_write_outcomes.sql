WITH sent AS (
    SELECT DISTINCT update_id, accountId AS account_id, version,
           (accountId IS NOT NULL AND esDocument IS NOT NULL AND version >= 0) IS TRUE AS is_valid
    FROM account_updates
),
compared AS (
    SELECT sent.*, CASE WHEN is_valid THEN greatest(resume_index.version, max(sent.version) OVER (
               PARTITION BY account_id, is_valid ORDER BY update_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) END AS prior_version
    FROM sent LEFT JOIN resume_index ON _id = account_id
)
SELECT update_id, account_id, version, prior_version,
       CASE WHEN NOT is_valid THEN 400
            WHEN prior_version IS NULL THEN 201
            WHEN version > prior_version THEN 200
            ELSE 409 END AS status,
       CASE status WHEN 400 THEN 'failed' WHEN 409 THEN 'conflict' ELSE 'indexed' END AS outcome
FROM compared
