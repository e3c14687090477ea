-- uses: typed_records
SELECT
    file_name,
    ids[1] AS transaction_id,
    ids[2] AS customer_card_id,
    amounts[3] AS transaction_summ,
    rounded_time AS transaction_datetime,
    ids[5] AS transaction_store_id
FROM typed_records
WHERE target_table = 'receipts' AND field_delimiter = chr(9)
QUALIFY bool_and(well_formed) OVER (PARTITION BY file_name)
