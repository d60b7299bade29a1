WITH documents AS (
    SELECT _source.country AS country, _source.resumeVector::DOUBLE[] AS v,
           CASE WHEN v IS NULL THEN 'missing'
                WHEN len(v) <> 16 THEN 'wrong_length'
                WHEN len([x FOR x IN v IF isfinite(x)]) < 16 THEN 'degenerate'
                WHEN len([x FOR x IN v IF x <> 0]) = 0 THEN 'degenerate'
                ELSE 'usable' END AS kind
    FROM resume_index
)
SELECT country, count(*) AS n_docs,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'wrong_length') AS n_wrong_length,
       count(*) FILTER (kind = 'degenerate') AS n_degenerate,
       count(*) FILTER (kind = 'usable') AS n_usable,
       n_usable / n_docs AS usable_share,
       avg(sqrt(list_sum([x * x FOR x IN v]))) FILTER (kind = 'usable') AS mean_norm
FROM documents
GROUP BY country
