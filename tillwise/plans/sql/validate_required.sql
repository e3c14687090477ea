-- uses: typed_fields
SELECT DISTINCT
    record_id, target_table,
    if(len(fields) = width, column_name, '') AS column_name,
    CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) <> width THEN 'field_count'
        ELSE field_fault
    END AS rule_name
FROM typed_fields
WHERE rule_name IS NOT NULL
