WITH writes AS (
    SELECT accountId AS account_id, NULL::BIGINT AS sequence, version,
           doc.state AS state,
           doc.summary AS summary,
           doc.additionalInfo AS additional_info,
           doc.extra AS extra,
           len(doc.anycompany)::INT AS n_companies,
           len(doc.allAttrs.skills)::INT AS n_skills,
           doc.resumeVector IS NOT NULL AS has_vector
    FROM upsert_index
    UNION ALL
    SELECT accountId, record_id, version,
           esDocument.state,
           esDocument.summary,
           esDocument.additionalInfo,
           esDocument.extra,
           len(esDocument.anycompany)::INT,
           len(esDocument.allAttrs.skills)::INT,
           false
    FROM accounts
    WHERE accountId IS NOT NULL AND state IN ('PUBLIC', 'LIMITED') AND country IN ('US', 'CA', 'GB')
      AND lastModifiedDate BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-10-01'
)
SELECT account_id,
       any_value(COLUMNS(* EXCLUDE (account_id, sequence, has_vector)) ORDER BY sequence DESC),
       bool_or(has_vector) AS has_vector
FROM writes
GROUP BY account_id
