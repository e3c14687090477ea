-- Data records with their unquoted fields, which are null for a stray or unclosed quote.
SELECT
    record_id, file_name, target_table, field_delimiter,
    if(regexp_full_match(field_delimiter || record_text, '(' || field_pattern || ')+'), [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(field_delimiter || record_text, field_pattern, 1)
    ], NULL) AS fields
FROM (
    SELECT *, field_delimiter || '("(?:[^"]|"")*"|[^"' || field_delimiter || ']*)' AS field_pattern
    FROM import_records
    WHERE line_no <> 1 AND field_delimiter IN (',', chr(9))
)
