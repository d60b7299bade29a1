WITH sources AS (
    SELECT accountId, version, concat(
        esDocument.summary,
        CASE WHEN len(esDocument.allJobDescs) = len(esDocument.allNormalizedJobTitles)
             THEN array_to_string(esDocument.allNormalizedJobTitles, '') END
    ) AS model_text
    FROM accounts
    WHERE esDocument IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accountId, version ORDER BY record_id) = 1
)
SELECT _id AS account_id, resume_index.version,
       CASE WHEN len(_source.resumeVector) = 16 THEN 'kept'
            WHEN accountId IS NULL THEN 'no_source'
            ELSE 'embedded' END AS action,
       CASE WHEN action = 'embedded' THEN
           [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)]
       ELSE _source.resumeVector END AS vector
FROM resume_index LEFT JOIN sources ON accountId = _id AND sources.version = resume_index.version
