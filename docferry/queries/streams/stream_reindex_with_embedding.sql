WITH newest AS (
    SELECT *, concat(
        esDocument.summary,
        CASE WHEN len(esDocument.allJobDescs) = len(esDocument.allNormalizedJobTitles)
             THEN array_to_string(esDocument.allNormalizedJobTitles, '') END
    ) AS model_text
    FROM account_updates
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED') AND accountId IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, update_id) = 1
)
SELECT accountId AS account_id, version, esDocument.summary AS summary,
       [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)]
           AS vector
FROM newest
