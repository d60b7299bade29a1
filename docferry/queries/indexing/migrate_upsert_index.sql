WITH contenders AS (
    SELECT _id AS account_id, version, 'versioned' AS origin, _source AS body FROM resume_index
    UNION ALL
    SELECT accountId, version, 'upsert', doc
    FROM upsert_index
    WHERE doc IS NOT NULL AND version >= 0
)
SELECT account_id, version, origin, body.state AS state, body.summary AS summary,
       body.resumeVector IS NOT NULL AS has_vector
FROM contenders
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, origin = 'upsert') = 1
