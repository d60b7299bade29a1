-- Two simple regressions in turn: take the documents out of both other columns, then fit the rest.
WITH calls AS (
    SELECT DISTINCT call_id, len(account_ids) AS docs, request_bytes / 1024 AS kb, latency_ms AS ms
    FROM model_calls
    WHERE status = 200 AND latency_ms IS NOT NULL AND request_bytes IS NOT NULL
),
beyond_docs AS (
    SELECT *, kb - docs * (SELECT covar_pop(kb, docs) / nullif(var_pop(docs), 0) FROM calls) AS rest
    FROM calls
),
per_kb AS (
    SELECT CASE WHEN var_pop(rest) > 1e-12 * var_pop(kb) THEN regr_slope(ms, rest) END AS ms_per_kb
    FROM beyond_docs
),
fit AS (
    SELECT regr_intercept(ms - ms_per_kb * kb, docs) AS base_ms,
           regr_slope(ms - ms_per_kb * kb, docs) AS ms_per_doc,
           any_value(ms_per_kb) AS ms_per_kb
    FROM calls, per_kb
)
SELECT count(*) AS n_calls, any_value(fit.base_ms) AS base_ms,
       any_value(fit.ms_per_doc) AS ms_per_doc, any_value(fit.ms_per_kb) AS ms_per_kb,
       sqrt(avg(pow(ms - fit.base_ms - fit.ms_per_doc * docs - fit.ms_per_kb * kb, 2))) AS rmse_ms
FROM calls, fit
