-- One row per data record and column of its table, with the field read as each kind of value.
-- uses: split_records loadable_columns
SELECT
    *,
    if(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS BIGINT), NULL) AS id_value,
    if(regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(
        try_cast(regexp_extract(bare, '[^.]*(\.[0-9]{1,14})?') AS DECIMAL(38, 14))
        AS DECIMAL(19, 13)
    ), NULL) AS amount_value,
    if(
        regexp_full_match(iso, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND NOT starts_with(iso, '0000'),
        try_cast(iso AS TIMESTAMP),
        NULL
    ) AS time_value,
    CASE
        WHEN field IS NULL THEN if(optional, NULL, 'missing')
        WHEN kind = 'id' AND id_value IS NULL THEN 'invalid'
        WHEN kind = 'amount' AND ifnull(abs(amount_value) >= 100000, true) THEN 'invalid'
        WHEN kind = 'time' AND time_value IS NULL THEN 'invalid'
    END AS field_fault
FROM (
    SELECT
        *,
        fields[place] AS field,
        trim(field, ' ') AS bare,
        regexp_replace(bare, '^(\d\d?)\.(\d\d?)\.(\d{4}) ', '\3-\2-\1 ') AS iso
    FROM split_records
    JOIN loadable_columns USING (target_table)
)
