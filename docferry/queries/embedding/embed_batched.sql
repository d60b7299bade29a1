WITH documents AS (
    SELECT *, concat(
        esDocument.summary,
        CASE WHEN len(esDocument.allJobDescs) = len(esDocument.allNormalizedJobTitles)
             THEN array_to_string(esDocument.allNormalizedJobTitles, '') END
    ) AS model_text
    FROM accounts
    WHERE esDocument IS NOT NULL
)
SELECT record_id, esDocument.accountId AS account_id,
       [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)]
           AS vector
FROM documents
