-- uses: typed_records
SELECT DISTINCT ON (ids[1])
    ids[1] AS transaction_id,
    ids[2] AS customer_card_id,
    amounts[3] AS transaction_summ,
    rounded_time AS transaction_datetime,
    ids[5] AS transaction_store_id,
    record_id
FROM typed_records
WHERE target_table = 'receipts'
    AND well_formed
    AND ids[1] NOT IN (SELECT transaction_id FROM receipts)
ORDER BY ids[1], record_id
