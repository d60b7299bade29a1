WITH months AS (
    SELECT month_no::INT AS month_no, make_timestamp(2024, month_no, 1, 0, 0, 0) AS first_day
    FROM generate_series(1, 12) AS numbers(month_no)
),
sent AS (
    SELECT month_no, accountId, version,
           (accountId IS NOT NULL AND version >= 0) IS TRUE AS is_valid
    FROM months JOIN accounts
      ON greatest(esDocument.lastModified, esDocument.jsLastAppliedDate) >= epoch_ms(first_day)
     AND least(esDocument.lastModified, esDocument.jsLastAppliedDate)
         < epoch_ms(first_day + INTERVAL 1 MONTH)
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
),
offered AS (
    SELECT 0 AS month_no, _id AS accountId, version FROM resume_index
    UNION ALL
    SELECT month_no, accountId, version FROM sent WHERE is_valid
),
compared AS (
    SELECT *, is_valid AND NOT EXISTS (
        FROM offered
        WHERE offered.accountId = sent.accountId
          AND offered.month_no < sent.month_no AND offered.version >= sent.version
    ) AS is_newer
    FROM sent
)
SELECT months.month_no, count(is_valid) AS selected,
       count(DISTINCT accountId) FILTER (is_newer) AS docs_indexed,
       count(*) FILTER (is_valid) - docs_indexed AS version_conflicts,
       count(*) FILTER (NOT is_valid) AS docs_failed,
       (SELECT count(DISTINCT accountId) FROM offered WHERE month_no <= months.month_no)
           AS index_size
FROM months LEFT JOIN compared USING (month_no)
GROUP BY months.month_no
