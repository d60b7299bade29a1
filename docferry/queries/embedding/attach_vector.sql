WITH documents AS (
    SELECT *, concat(
        esDocument.summary,
        CASE WHEN len(esDocument.allJobDescs) = len(esDocument.allNormalizedJobTitles)
             THEN array_to_string(esDocument.allNormalizedJobTitles, '') END
    ) AS model_text
    FROM accounts
    WHERE esDocument IS NOT NULL
)
SELECT record_id, struct_insert(
    CASE WHEN esDocument IS NOT NULL THEN {
        accountId: esDocument.accountId, state: esDocument.state, country: esDocument.country,
        lastModified: esDocument.lastModified, jsLastAppliedDate: esDocument.jsLastAppliedDate,
        summary: esDocument.summary, additionalInfo: esDocument.additionalInfo,
        anycompany: esDocument.anycompany, allAttrs: esDocument.allAttrs, extra: esDocument.extra
    } END,
    resumeVector :=
        [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)]
) AS body
FROM documents
