-- Every entry of every suite, with its arguments and status.
WITH suites AS (
    SELECT
        suite_name,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM quality_suites
),
listed AS (
    SELECT suite_name, generate_subscripts(entries, 1)::INT AS rule_no, unnest(entries) AS entry
    FROM (SELECT suite_name, json_extract(body, '$.expectations[*]') AS entries FROM suites)
),
parsed AS (
    SELECT
        suite_name,
        rule_no,
        json_extract_string(entry, '$.expectation_type') AS expectation_type,
        json_extract_string(entry, '$.kwargs.column') AS column_name,
        json_extract_string(entry, '$.kwargs.regex') AS regex,
        try_cast(json_extract(entry, '$.kwargs.value_set') AS VARCHAR[]) AS value_set,
        try_cast(json_extract(entry, '$.kwargs.type_list') AS VARCHAR[]) AS type_list,
        CASE expectation_type
            WHEN 'expect_column_to_exist' THEN 'exists'
            WHEN 'expect_column_values_to_not_be_null' THEN 'not_null'
            WHEN 'expect_column_values_to_be_in_set' THEN 'in_set'
            WHEN 'expect_column_values_to_match_regex' THEN 'matches'
            WHEN 'expect_column_values_to_be_in_type_list' THEN 'has_type'
        END AS kind
    FROM listed
)
SELECT
    *,
    CASE
        WHEN kind IS NULL THEN 'unknown_type'
        WHEN column_name IS NULL
            OR (kind = 'in_set' AND value_set IS NULL)
            OR (kind = 'matches' AND regex IS NULL)
            OR (kind = 'has_type' AND type_list IS NULL) THEN 'missing_argument'
        ELSE 'ok'
    END AS status
FROM parsed
UNION ALL BY NAME
SELECT suite_name, 0 AS rule_no, 'unreadable' AS status FROM suites WHERE body IS NULL
