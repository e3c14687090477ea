-- Data records with their fields as lists of ids and of amounts, and their time to the second.
-- uses: typed_fields
SELECT
    record_id, file_name, target_table, field_delimiter, fields,
    list(id_value ORDER BY place) AS ids,
    list(try_cast(amount_value AS DECIMAL(18, 13)) ORDER BY place) AS amounts,
    date_trunc('second', max(time_value) + INTERVAL 500 MILLISECOND) AS rounded_time,
    count(field_fault) FILTER (place <= len(fields)) AS bad_fields,
    ifnull(len(fields) = max(width) AND bad_fields = 0, false) AS well_formed
FROM typed_fields
GROUP BY record_id, file_name, target_table, field_delimiter, fields
