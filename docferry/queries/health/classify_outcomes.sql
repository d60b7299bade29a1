SELECT action_id, run_id, account_id, status,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'indexed'
            WHEN status = 409 THEN 'conflict'
            ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'failed' THEN error END AS error,
       count(DISTINCT result_id) OVER (PARTITION BY action_id) AS tries
FROM write_results
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY attempt DESC, result_id DESC) = 1
