-- uses: typed_records
WITH stored (target_table, key_value) AS (
    SELECT 'sku_groups', group_id::VARCHAR FROM sku_groups
    UNION SELECT 'customers', customer_id::VARCHAR FROM customers
    UNION SELECT 'skus', sku_id::VARCHAR FROM skus
    UNION SELECT 'cards', customer_card_id::VARCHAR FROM cards
    UNION SELECT 'receipts', transaction_id::VARCHAR FROM receipts
    UNION SELECT 'store_prices', transaction_store_id || ':' || sku_id FROM store_prices
), claims AS (
    SELECT
        record_id, target_table,
        concat_ws(':', ids[1], if(target_table = 'store_prices', ids[2], NULL)) AS key_value,
        min(record_id) OVER (PARTITION BY target_table, key_value) AS first_record_id
    FROM typed_records
    WHERE well_formed AND target_table NOT IN ('receipt_lines', 'analysis_date')
)
SELECT
    record_id, target_table,
    if(stored.key_value IS NULL, 'repeated', 'stored') AS rule_name,
    key_value, first_record_id
FROM claims
LEFT JOIN stored USING (target_table, key_value)
WHERE rule_name = 'stored' OR record_id > first_record_id
