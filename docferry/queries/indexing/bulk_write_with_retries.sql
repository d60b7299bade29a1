WITH answers AS (
    SELECT *, CASE WHEN accountId IS NULL OR version IS NULL OR version < 0 THEN 400
                   WHEN version % 5 = 4 THEN 429
                   WHEN accountId % 7 = 0 THEN 409
                   ELSE 201 END AS status
    FROM accounts
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
)
SELECT record_id, accountId AS account_id,
       if(status = 400, 1, least(version % 5 + 1, 4))::INT AS tries, status,
       CASE status WHEN 201 THEN 'indexed' WHEN 409 THEN 'conflict' ELSE 'failed' END AS outcome
FROM answers
