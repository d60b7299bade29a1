WITH pooled AS (
    SELECT accountId, version, esDocument, 0 AS origin, record_id AS id, true AS is_early
    FROM accounts
    UNION ALL
    SELECT accountId, version, esDocument, 1, update_id, received_at < TIMESTAMP '2025-01-30'
    FROM account_updates
),
writes AS (
    SELECT _id AS account_id, version, 0 AS load_no, 0 AS origin, 0 AS id,
           _source.state AS state, _source.summary AS summary,
           _source.resumeVector IS NOT NULL AS has_vector
    FROM resume_index
    UNION ALL
    SELECT accountId, version, load_no, origin, id, esDocument.state, esDocument.summary, false
    FROM pooled, (VALUES (1), (2)) AS loads(load_no)
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED') AND accountId IS NOT NULL AND version >= 0
      AND if(load_no = 1, is_early, greatest(esDocument.lastModified, esDocument.jsLastAppliedDate)
                                    >= epoch_ms(TIMESTAMP '2025-01-29'))
)
SELECT account_id, version, load_no,
       max(version) FILTER (load_no < 2) OVER (PARTITION BY account_id) AS previous_version,
       state, summary, has_vector
FROM writes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, load_no, origin, id) = 1
