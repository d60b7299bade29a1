WITH parsed AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(response) AND regexp_full_match(
               regexp_replace(response, '\s', '', 'g'), '\[((null|\[[-+.,0-9eE]*\]),?)*\]'
           ) THEN response::JSON::FLOAT[][] END AS vectors
    FROM model_calls
),
calls AS (
    SELECT *, coalesce(status = 200 AND len(vectors) = len(account_ids), false) AS is_good
    FROM parsed
),
per_account AS (
    SELECT DISTINCT account_id, called_at, call_id, run_id, status, is_good
    FROM calls, unnest(account_ids) AS sent(account_id)
    WHERE account_id IS NOT NULL
),
trailing_failures AS (
    FROM per_account
    QUALIFY NOT bool_or(is_good)
        OVER (PARTITION BY account_id ORDER BY called_at DESC, call_id DESC)
)
SELECT account_id, count(*) OVER (PARTITION BY account_id) AS n_failed,
       call_id AS last_call_id, run_id AS last_run_id, status AS last_status
FROM trailing_failures
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY called_at DESC, call_id DESC) = 1
