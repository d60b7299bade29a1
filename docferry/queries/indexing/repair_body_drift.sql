WITH sources AS (
    FROM (
        SELECT accountId, version, esDocument, correction_id, NULL AS record_id
        FROM account_corrections
        UNION ALL
        SELECT accountId, version, esDocument, NULL, record_id FROM accounts
    )
    WHERE esDocument IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY accountId, version ORDER BY correction_id DESC NULLS LAST, record_id
    ) = 1
),
pairs AS (
    SELECT _id, stored.version, _source AS body, esDocument AS source
    FROM resume_index AS stored
    LEFT JOIN sources ON accountId = _id AND sources.version = stored.version
),
compared AS (
    SELECT *,
           CASE WHEN source IS NULL THEN 'unchanged'
                WHEN (body.accountId, body.summary, body.additionalInfo, body.anycompany,
                      body.allAttrs) IS DISTINCT FROM
                     (source.accountId, source.summary, source.additionalInfo, source.anycompany,
                      source.allAttrs) THEN 'embedded'
                WHEN (body.state, body.country, body.lastModified, body.jsLastAppliedDate,
                      body.extra) IS DISTINCT FROM
                     (source.state, source.country, source.lastModified, source.jsLastAppliedDate,
                      source.extra) THEN 'vector_kept'
                ELSE 'unchanged' END AS action,
           concat(
               source.summary,
               CASE WHEN len(source.allJobDescs) = len(source.allNormalizedJobTitles)
                    THEN array_to_string(source.allNormalizedJobTitles, '') END
           ) AS model_text
    FROM pairs
)
SELECT _id AS account_id, version, action,
       if(source IS NULL, body.state, source.state) AS state,
       if(source IS NULL, body.country, source.country) AS country,
       if(source IS NULL, body.jsLastAppliedDate, source.jsLastAppliedDate) AS last_applied,
       if(source IS NULL, body.summary, source.summary) AS summary,
       if(source IS NULL, body.anycompany, source.anycompany) AS companies,
       if(source IS NULL, body.extra, source.extra) AS extra,
       if(action = 'embedded',
          [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)],
          body.resumeVector) AS vector
FROM compared
