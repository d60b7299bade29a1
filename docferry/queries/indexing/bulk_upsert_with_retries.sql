WITH combined AS (
    SELECT max(record_id) AS last_record_id, accountId AS account_id, count(*) AS n_records,
           any_value(version ORDER BY record_id DESC) AS version
    FROM accounts
    WHERE state IN ('PUBLIC', 'LIMITED')
    GROUP BY accountId, CASE WHEN accountId IS NULL THEN record_id END
),
sent AS (
    SELECT accountId AS account_id, record_id,
           esDocument.state AS state,
           esDocument.summary AS summary,
           esDocument.additionalInfo AS additional_info,
           esDocument.extra AS extra,
           len(esDocument.anycompany)::INT AS n_companies,
           len(esDocument.allAttrs.skills)::INT AS n_skills
    FROM accounts
    WHERE accounts.state IN ('PUBLIC', 'LIMITED')
),
bodies AS (
    SELECT account_id,
           any_value(COLUMNS(* EXCLUDE (account_id, record_id)) ORDER BY record_id DESC)
    FROM sent
    GROUP BY account_id
),
answers AS (
    SELECT *, (account_id % 5 + 5) % 5 AS n_throttled,
           CASE WHEN account_id IS NULL THEN 400
                WHEN n_throttled = 4 THEN 429
                ELSE 200 END AS status
    FROM combined
)
SELECT last_record_id, account_id, n_records, version,
       if(account_id IS NULL, 0, least(n_throttled + 1, 4))::INT AS tries,
       status, if(status = 200, 'indexed', 'failed') AS outcome,
       state, summary, additional_info, extra, n_companies, n_skills
FROM answers LEFT JOIN bodies USING (account_id)
