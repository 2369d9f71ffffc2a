-- A condition on a `value` joined to an entry of a suite. `$` also matches before a final newline.
CASE kind
    WHEN 'not_null' THEN value IS NULL
    WHEN 'in_set' THEN NOT list_contains(value_set, value)
    WHEN 'matches' THEN NOT regexp_matches(value, regexp_replace(regex, '\$$', '\\n?$'))
END
