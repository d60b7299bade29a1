WITH selected AS (
    SELECT *, concat(
        esDocument.summary,
        array_to_string([job.title FOR job IN esDocument.allAttrs.experiences], '')
    ) AS model_text
    FROM accounts
    WHERE accountId IS NOT NULL AND state IN ('PUBLIC', 'LIMITED')
),
writes AS (
    SELECT accountId AS account_id, NULL::BIGINT AS sequence, version,
           doc.state AS state, doc.summary AS summary, doc.resumeVector AS vector
    FROM upsert_index
    UNION ALL
    SELECT accountId, record_id, version, esDocument.state, esDocument.summary,
        CASE WHEN esDocument IS NOT NULL AND coalesce(length(esDocument.summary), 0) <= 2000 THEN
            [(('0x' || md5(model_text || ':' || i)[:4])::INT / 32768 - 1)::FLOAT FOR i IN range(16)]
        END
    FROM selected
)
SELECT account_id, any_value(COLUMNS(* EXCLUDE (account_id, sequence)) ORDER BY sequence DESC)
FROM writes
GROUP BY account_id
