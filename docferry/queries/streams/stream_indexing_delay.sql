SELECT update_id, accountId AS account_id, updates.version, result_id,
       (epoch_us(logged_at) - epoch_us(received_at)) // 1000 AS delay_ms
FROM account_updates AS updates
LEFT JOIN (FROM write_results WHERE status BETWEEN 200 AND 299) AS results
  ON results.account_id = accountId AND results.version = updates.version
 AND logged_at BETWEEN received_at AND received_at + INTERVAL 72 HOUR
WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
  AND accountId IS NOT NULL AND updates.version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY logged_at, result_id) = 1
