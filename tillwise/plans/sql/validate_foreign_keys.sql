SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'skus', 'group_id', group_id FROM skus ANTI JOIN sku_groups USING (group_id)
    UNION ALL
    SELECT 'store_prices', 'sku_id', sku_id FROM store_prices ANTI JOIN skus USING (sku_id)
    UNION ALL
    SELECT 'cards', 'customer_id', customer_id FROM cards ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'receipts', 'customer_card_id', customer_card_id
    FROM receipts ANTI JOIN cards USING (customer_card_id)
    UNION ALL
    SELECT 'receipt_lines', 'transaction_id', transaction_id
    FROM receipt_lines ANTI JOIN receipts USING (transaction_id)
    UNION ALL
    SELECT 'receipt_lines', 'sku_id', sku_id FROM receipt_lines ANTI JOIN skus USING (sku_id)
) AS orphans (table_name, column_name, missing_id)
GROUP BY ALL
