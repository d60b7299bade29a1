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
)
SELECT call_id, (n - 1)::INT AS position, account_ids[n] AS account_id, vectors[n] AS vector
FROM calls, unnest(generate_series(1, len(account_ids))) AS positions(n)
WHERE is_good
