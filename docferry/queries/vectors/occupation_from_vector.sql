WITH documents AS (
    SELECT _id AS account_id, _source.resumeVector::DOUBLE[] AS v,
           nullif(_source.allAttrs.occupations[1].label, '') AS label,
           CASE WHEN label IS NULL THEN 'unlabelled'
                WHEN _id % 5 = 0 THEN 'test'
                ELSE 'train' END AS role
    FROM resume_index
    WHERE len(v) = 16
      AND len([x FOR x IN v IF isfinite(x)]) = 16 AND len([x FOR x IN v IF x <> 0]) > 0
),
components AS (
    SELECT label AS candidate, i, avg(v[i]) AS mean
    FROM documents, generate_series(1, 16) AS positions(i)
    WHERE role = 'train'
    GROUP BY label, i
),
distances AS (
    SELECT account_id, candidate, sum(pow(v[i] - mean, 2) ORDER BY i) AS distance
    FROM documents, components
    GROUP BY account_id, candidate
)
SELECT account_id, role, label, first(candidate ORDER BY distance, candidate) AS predicted
FROM documents LEFT JOIN distances USING (account_id)
GROUP BY account_id, role, label
