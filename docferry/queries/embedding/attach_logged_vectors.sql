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
newest AS (
    SELECT call_id, account_ids[n] AS account, vectors[n] AS logged
    FROM calls, unnest(generate_series(1, len(account_ids))) AS positions(n)
    WHERE is_good AND logged IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY account ORDER BY called_at DESC, call_id DESC, n DESC) = 1
)
SELECT _id AS account_id, version, call_id, coalesce(logged, _source.resumeVector) AS vector
FROM resume_index LEFT JOIN newest ON account = _id
