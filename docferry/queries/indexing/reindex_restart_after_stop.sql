WITH newest AS (
    FROM accounts
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
      AND accountId IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, record_id) = 1
),
contenders AS (
    SELECT _id AS account_id, version, false AS written,
           _source.state AS state, _source.country AS country, _source.summary AS summary
    FROM resume_index
    UNION ALL
    SELECT accountId, version, true,
           esDocument.state, esDocument.country, esDocument.summary
    FROM newest
)
FROM contenders
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, written) = 1
