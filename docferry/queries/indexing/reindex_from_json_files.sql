WITH RECURSIVE declared(path, type) AS (
    SELECT '$', schema_json::JSON FROM source_schemas WHERE schema_key = 'accounts_v2'
    UNION ALL
    SELECT path || child.step, child.type
    FROM declared, unnest(CASE type ->> 'type'
        WHEN 'array' THEN [{step: '[]', type: (type -> 'elementType')}]
        WHEN 'struct' THEN [{step: '.' || (f ->> 'name'), type: (f -> 'type')}
                            FOR f IN json_extract(type, '$.fields[*]')]
    END) AS children(child)
),
objects AS (
    SELECT line_id, raw_line,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                THEN raw_line::JSON END AS j
    FROM account_dump
    WHERE regexp_matches(raw_line, '\S')
),
misfits AS (
    SELECT line_id
    FROM (SELECT line_id, fullkey, node.type AS found, value FROM objects, json_tree(j) AS node)
    JOIN declared ON path = regexp_replace(fullkey, '\[\d+\]', '[]', 'g')
    WHERE found <> 'NULL' AND NOT CASE coalesce(type ->> 'type', type ->> '$')
        WHEN 'struct' THEN found = 'OBJECT'
        WHEN 'array' THEN found = 'ARRAY'
        WHEN 'boolean' THEN found = 'BOOLEAN'
        WHEN 'long' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'integer' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(value AS INT) IS NOT NULL
        ELSE found = 'VARCHAR'
    END
),
lines AS (
    SELECT raw_line, CASE WHEN line_id NOT IN (FROM misfits) THEN j END AS j FROM objects
),
records AS (
    SELECT (j ->> 'record_id')::BIGINT AS record_id,
           (j ->> 'accountId')::BIGINT AS accountId,
           (j ->> 'version')::BIGINT AS version,
           j ->> '$.esDocument.state' AS state,
           j ->> '$.esDocument.country' AS country,
           j ->> '$.esDocument.summary' AS summary
    FROM lines
),
newest AS (
    FROM records
    WHERE state IN ('PUBLIC', 'LIMITED')
      AND accountId IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, record_id) = 1
),
contenders AS (
    SELECT _id AS account_id, version, false AS written,
           _source.state AS state, _source.country AS country, _source.summary AS summary
    FROM resume_index
    UNION ALL
    SELECT accountId, version, true,
           state, country, summary
    FROM newest
)
FROM contenders
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, written) = 1
