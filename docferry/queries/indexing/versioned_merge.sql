WITH newest AS (
    FROM account_updates
    WHERE esDocument IS NOT NULL
      AND accountId IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, update_id) = 1
),
contenders AS (
    SELECT _id AS account_id, version, NULL::BIGINT AS update_id,
           _source.state AS state, _source.summary AS summary, _source.extra AS extra,
           _source.resumeVector IS NOT NULL AS has_vector
    FROM resume_index
    UNION ALL
    SELECT accountId, version, update_id,
           esDocument.state, esDocument.summary, esDocument.extra, false
    FROM newest
)
FROM contenders
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, update_id NULLS FIRST) = 1
