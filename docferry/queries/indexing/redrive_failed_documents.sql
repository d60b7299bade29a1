WITH latest AS (
    SELECT account_id, status AS last_status
    FROM write_results
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY logged_at DESC, result_id DESC) = 1
),
sources AS (
    FROM accounts
    WHERE esDocument IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, record_id) = 1
)
SELECT account_id, last_status, record_id, sources.version, resume_index.version AS stored_version,
       CASE WHEN record_id IS NULL THEN 'no_source'
            WHEN stored_version >= sources.version THEN 'conflict'
            ELSE 'indexed' END AS outcome
FROM latest LEFT JOIN sources ON accountId = account_id LEFT JOIN resume_index ON _id = account_id
WHERE (last_status BETWEEN 200 AND 299 OR last_status = 409) IS NOT TRUE
