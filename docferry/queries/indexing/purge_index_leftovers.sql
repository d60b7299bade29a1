WITH pooled AS (
    SELECT accountId, version, esDocument, 0 AS origin, record_id AS id FROM accounts
    UNION ALL
    SELECT accountId, version, esDocument, 1, update_id FROM account_updates
),
newest AS (
    SELECT accountId, version AS source_version, esDocument.state AS source_state
    FROM pooled
    WHERE accountId IS NOT NULL AND esDocument IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, origin, id) = 1
),
judged AS (
    SELECT *, CASE WHEN (_source.state IN ('PUBLIC', 'LIMITED')) IS NOT TRUE THEN 'kept'
                   WHEN accountId IS NULL THEN 'gone'
                   WHEN source_state IN ('PUBLIC', 'LIMITED') THEN 'kept'
                   WHEN source_version < version THEN 'kept'
                   ELSE 'hidden' END AS status
    FROM resume_index LEFT JOIN newest ON accountId = _id
),
writes AS (
    SELECT _id AS account_id, if(status = 'hidden', source_version, version) AS version, status,
           if(status = 'kept', _source.state, NULL) AS state,
           if(status = 'kept', _source.summary, NULL) AS summary, NULL AS update_id
    FROM judged
    UNION ALL
    SELECT late.accountId, late.version, if(status IN ('gone', 'hidden'), 'restored', 'written'),
           esDocument.state, esDocument.summary, update_id
    FROM late_updates AS late LEFT JOIN judged ON late.accountId = _id
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
      AND late.accountId IS NOT NULL AND late.version >= 0
)
SELECT * EXCLUDE (update_id)
FROM writes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, update_id NULLS FIRST) = 1
