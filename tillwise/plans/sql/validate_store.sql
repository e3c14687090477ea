SELECT DISTINCT table_name, row_id, transaction_id, transaction_store_id
FROM (
    SELECT 'receipts' AS table_name, transaction_id AS row_id, * FROM receipts
    UNION ALL BY NAME
    SELECT 'receipt_changes' AS table_name, change_id AS row_id, *
    FROM receipt_changes
    WHERE change_kind IN ('insert', 'update')
)
ANTI JOIN store_prices USING (transaction_store_id)
