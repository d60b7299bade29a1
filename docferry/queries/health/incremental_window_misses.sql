WITH deadlines AS (
    SELECT DISTINCT update_id, accountId AS account_id,
           greatest(esDocument.lastModified, esDocument.jsLastAppliedDate)::HUGEINT AS latest,
           latest - (latest % 86400000 + 86400000) % 86400000 + 26 * 3600000 AS deadline,
           epoch_us(received_at) - deadline * 1000 AS overdue
    FROM account_updates
    WHERE esDocument IS NOT NULL
)
SELECT update_id, account_id, if(latest IS NULL, 'undated', 'late') AS reason,
       (1 + overdue // 86400000000)::BIGINT AS lookback_days
FROM deadlines
WHERE latest IS NULL OR overdue >= 0
