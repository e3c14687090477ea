-- The patterns are the accepted formats of emails, phone numbers and names.
-- uses: typed_fields
SELECT record_id, column_name, field AS bad_value
FROM typed_fields
WHERE target_table = 'customers' AND len(fields) = 5 AND place > 1 AND NOT CASE place
    WHEN 4 THEN regexp_full_match(field, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}', 's')
    WHEN 5 THEN regexp_full_match(field, '\+7[0-9]{10}')
    ELSE regexp_full_match(field, '[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*')
END
