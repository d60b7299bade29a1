WITH objects AS (
    SELECT line_id, raw_line,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                THEN raw_line::JSON END AS j
    FROM account_dump
    WHERE regexp_matches(raw_line, '\S')
),
fields AS (
    SELECT line_id, f.key AS path, f.type FROM objects, json_each(j) AS f
    UNION ALL
    SELECT line_id, 'esDocument.' || f.key, f.type
    FROM objects, json_each(j, '$.esDocument') AS f
    WHERE json_type(j, '$.esDocument') = 'OBJECT'
),
top_level AS (
    SELECT unnest(json_extract(schema_json, '$.fields[*]')) AS field
    FROM source_schemas
    WHERE schema_key = 'accounts_v2'
),
known AS (
    SELECT field ->> 'name' FROM top_level
    UNION ALL
    SELECT 'esDocument.' || unnest(field ->> '$.type.fields[*].name')
    FROM top_level
    WHERE (field ->> 'name') = 'esDocument'
)
SELECT path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT line_id) AS n_lines,
       min(line_id) AS first_line_id,
       path IN (FROM known) AS declared
FROM fields
GROUP BY 1, 2
