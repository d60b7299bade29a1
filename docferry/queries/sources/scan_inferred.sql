WITH objects AS (
    SELECT line_id, raw_line,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                THEN raw_line::JSON END AS j
    FROM account_dump
    WHERE regexp_matches(raw_line, '\S')
)
SELECT try_cast(j ->> 'record_id' AS BIGINT) AS record_id,
       try_cast(j ->> 'migrated' AS BOOLEAN) AS migrated,
       j ->> 'accountId' AS account_id,
       j ->> 'version' AS version,
       j ->> '$.esDocument.state' AS state,
       j ->> '$.esDocument.headline' AS headline,
       try_cast(j ->> '$.esDocument.desiredPay.amount' AS DOUBLE) AS pay_amount
FROM objects
WHERE j IS NOT NULL
