WITH sent AS (
    SELECT record_id, esDocument.accountId AS account_id, version,
           coalesce(account_id IS NOT NULL AND version >= 0, false) AS is_valid,
           row_number() OVER (PARTITION BY account_id ORDER BY version DESC, record_id) AS place
    FROM accounts
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
)
SELECT record_id, account_id, sent.version, resume_index.version AS stored_version,
       if(is_valid, 'conflict', 'failed') AS outcome
FROM sent LEFT JOIN resume_index ON _id = account_id
WHERE NOT is_valid OR place > 1 OR sent.version <= resume_index.version
