WITH newest AS (
    FROM accounts
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
      AND esDocument.accountId IS NOT NULL AND version >= 0
    QUALIFY row_number()
        OVER (PARTITION BY esDocument.accountId ORDER BY version DESC, record_id) = 1
),
contenders AS (
    SELECT _id AS account_id, version, false AS written,
           _source.state AS state, _source.summary AS summary,
           NULL::INT AS n_descs, NULL::INT AS n_titles
    FROM resume_index
    UNION ALL
    SELECT esDocument.accountId, version, true,
           esDocument.state, esDocument.summary,
           len(esDocument.allJobDescs)::INT, len(esDocument.allNormalizedJobTitles)::INT
    FROM newest
)
FROM contenders
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, written) = 1
