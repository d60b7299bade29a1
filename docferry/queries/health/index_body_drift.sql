WITH pairs AS (
    SELECT _id AS account_id, accounts.version, record_id, _source AS body, esDocument AS source
    FROM resume_index JOIN accounts ON accountId = _id AND accounts.version = resume_index.version
    WHERE esDocument IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY record_id) = 1
)
SELECT account_id, field_name, version, record_id
FROM pairs, unnest([
    'accountId', 'state', 'country', 'lastModified', 'jsLastAppliedDate',
    'summary', 'additionalInfo', 'anycompany', 'allAttrs', 'extra'
]) AS fields(field_name)
WHERE (to_json(body) ->> field_name) IS DISTINCT FROM (to_json(source) ->> field_name)
