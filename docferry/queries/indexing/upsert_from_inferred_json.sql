WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                         THEN raw_line::JSON END AS j
    FROM account_dump
),
rules AS (
    SELECT unnest(['$.accountId', '$.version', '$.esDocument.accountId',
                   '$.esDocument.lastModified', '$.esDocument.jsLastAppliedDate',
                   '$.esDocument.allAttrs.skills[].monthsOfExperience']) AS place, 'integer' AS kind
    UNION ALL SELECT unnest(['$.esDocument', '$.esDocument.allAttrs']), 'OBJECT'
    UNION ALL SELECT '$.esDocument.anycompany', 'texts'
    UNION ALL SELECT '$.esDocument.allAttrs.experiences[].isCurrent', 'BOOLEAN'
    UNION ALL
    SELECT '$.esDocument.allAttrs.' || name || suffix, kind
    FROM unnest(['skills', 'educations', 'occupations', 'certifications', 'experiences']) l(name),
         (VALUES ('', 'ARRAY'), ('[]', 'OBJECT')) AS parts(suffix, kind)
),
misfits AS (
    SELECT line_id
    FROM objects, json_tree(j) AS part
    JOIN rules ON place = regexp_replace(part.fullkey, '\[\d+\]', '[]', 'g')
    WHERE part.type <> 'NULL' AND NOT CASE kind
        WHEN 'integer' THEN regexp_full_match(part.value ->> '$', '-?\d+')
                            AND try_cast(part.value ->> '$' AS BIGINT) IS NOT NULL
        WHEN 'texts' THEN part.type IN ('ARRAY', 'VARCHAR')
        ELSE part.type = kind END
),
writes AS (
    SELECT accountId AS account_id, false AS is_new, NULL AS record_id, version,
           doc.summary AS summary, doc.lastModified AS last_modified, doc.anycompany AS companies,
           NULL AS headline, NULL AS pay, doc.resumeVector IS NOT NULL AS has_vector
    FROM upsert_index
    UNION ALL
    SELECT try_cast(j ->> 'accountId' AS BIGINT), true, try_cast(j ->> 'record_id' AS BIGINT),
           try_cast(j ->> 'version' AS BIGINT), j ->> '$.esDocument.summary',
           try_cast(j ->> '$.esDocument.lastModified' AS BIGINT),
           CASE json_type(j, '$.esDocument.anycompany')
               WHEN 'ARRAY' THEN j ->> '$.esDocument.anycompany[*]'
               WHEN 'VARCHAR' THEN [j ->> '$.esDocument.anycompany'] END,
           j ->> '$.esDocument.headline', j ->> '$.esDocument.desiredPay.amount', false
    FROM objects ANTI JOIN misfits USING (line_id)
    WHERE (j ->> 'state') IN ('PUBLIC', 'LIMITED') AND (j ->> 'accountId') IS NOT NULL
)
SELECT account_id,
       any_value(COLUMNS(['version', 'summary', 'last_modified', 'companies', 'headline'])
                 ORDER BY is_new DESC, record_id DESC),
       try_cast(any_value(pay ORDER BY is_new DESC, record_id DESC) AS DOUBLE) AS pay_amount,
       bool_or(has_vector) AS has_vector
FROM writes
GROUP BY account_id
