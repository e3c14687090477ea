-- uses: typed_records
SELECT file_name, ids[1] AS sku_id, fields[2] AS sku_name, ids[3] AS group_id
FROM typed_records
WHERE target_table = 'skus' AND field_delimiter = ','
QUALIFY bool_and(well_formed) OVER (PARTITION BY file_name)
