WITH pooled AS (
    SELECT accountId, version, esDocument, 0 AS origin, record_id AS id FROM accounts
    UNION ALL
    SELECT accountId, version, esDocument, 1, update_id FROM account_updates
),
newest AS (
    FROM pooled
    WHERE accountId IS NOT NULL AND esDocument IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, origin, id) = 1
)
SELECT _id AS account_id, resume_index.version AS index_version, _source.state AS index_state,
       if(accountId IS NULL, 'gone', 'hidden') AS reason,
       newest.version AS source_version, esDocument.state AS source_state
FROM resume_index LEFT JOIN newest ON accountId = _id
WHERE index_state IN ('PUBLIC', 'LIMITED')
  AND (accountId IS NULL OR source_version >= index_version)
  AND (source_state IN ('PUBLIC', 'LIMITED')) IS NOT TRUE
