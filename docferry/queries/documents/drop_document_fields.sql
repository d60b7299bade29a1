SELECT record_id,
       CASE WHEN esDocument IS NOT NULL THEN {
           accountId: esDocument.accountId, state: esDocument.state, country: esDocument.country,
           lastModified: esDocument.lastModified, jsLastAppliedDate: esDocument.jsLastAppliedDate,
           summary: esDocument.summary, additionalInfo: esDocument.additionalInfo,
           anycompany: esDocument.anycompany, allAttrs: esDocument.allAttrs, extra: esDocument.extra
       } END AS esDocument
FROM accounts
