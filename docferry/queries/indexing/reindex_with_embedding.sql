WITH newest AS (
    SELECT *, concat(
        esDocument.summary,
        CASE WHEN len(esDocument.allJobDescs) = len(esDocument.allNormalizedJobTitles)
             THEN array_to_string(esDocument.allNormalizedJobTitles, '') END
    ) AS model_text
    FROM accounts
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
      AND accountId IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, record_id) = 1
),
contenders AS (
    SELECT _id AS account_id, version, false AS written,
           _source.country AS country, _source.summary AS summary, _source.resumeVector AS vector
    FROM resume_index
    UNION ALL
    SELECT accountId, version, true,
           esDocument.country, esDocument.summary,
           [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)]
    FROM newest
)
FROM contenders
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, written) = 1
