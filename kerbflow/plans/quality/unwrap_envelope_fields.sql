WITH bodies AS (
    SELECT seq, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM space_envelopes
), envelopes AS (
    SELECT seq, body -> '$.payload' AS payload, body -> '$.schema.fields[*]' AS declarations
    FROM bodies
    WHERE json_type(body, '$.payload') = 'OBJECT' AND json_array_length(body, '$.schema.fields') > 0
), declared AS (
    SELECT seq, payload, generate_subscripts(declarations, 1) AS field_number, unnest(declarations) AS declaration
    FROM envelopes
), checked AS (
    SELECT seq, field_number, declaration ->> '$.field' AS field_name, declaration ->> '$.type' AS field_type,
        payload ->> ('/' || field_name) AS found, json_type(payload, '/' || field_name) AS kind,
        CASE WHEN found IS NULL AND (declaration -> '$.optional')::VARCHAR = 'true' THEN 'absent'
            WHEN found IS NULL THEN 'missing'
            WHEN field_type = 'string' AND kind = 'VARCHAR'
                OR field_type = 'int64' AND kind LIKE '%BIGINT' AND TRY_CAST(found AS BIGINT) IS NOT NULL
                OR field_type = 'boolean' AND kind = 'BOOLEAN' THEN 'ok'
            ELSE 'mistyped' END AS status
    FROM declared
)
SELECT seq, field_number::INT AS field_number, field_name, field_type, status,
    CASE WHEN status = 'ok' THEN found END AS field_value
FROM checked
UNION ALL
SELECT seq, 0, NULL, NULL, 'no_envelope', NULL FROM bodies ANTI JOIN envelopes USING (seq)
