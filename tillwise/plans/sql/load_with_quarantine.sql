-- uses: screened_records
WITH sound AS (
    FROM screened_records WHERE fault IS NULL
), known_groups AS (
    SELECT group_id FROM sku_groups
    UNION SELECT ids[1] FROM sound WHERE target_table = 'sku_groups'
), known_customers AS (
    SELECT customer_id FROM customers
    UNION SELECT ids[1] FROM sound WHERE target_table = 'customers'
), known_skus AS (
    SELECT sku_id FROM skus
    UNION SELECT ids[1] FROM sound WHERE target_table = 'skus' AND ids[3] IN (FROM known_groups)
), known_cards AS (
    SELECT customer_card_id FROM cards
    UNION SELECT ids[1] FROM sound WHERE target_table = 'cards' AND ids[2] IN (FROM known_customers)
), known_stores AS (
    SELECT transaction_store_id FROM store_prices
    UNION
    SELECT ids[1] FROM sound WHERE target_table = 'store_prices' AND ids[2] IN (FROM known_skus)
), known_receipts AS (
    SELECT transaction_id FROM receipts
    UNION
    SELECT ids[1]
    FROM sound
    WHERE target_table = 'receipts'
        AND ids[2] IN (FROM known_cards)
        AND ids[5] IN (FROM known_stores)
)
SELECT record_id, target_table, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN NOT CASE target_table
        WHEN 'skus' THEN ids[3] IN (FROM known_groups)
        WHEN 'cards' THEN ids[2] IN (FROM known_customers)
        WHEN 'store_prices' THEN ids[2] IN (FROM known_skus)
        WHEN 'receipts' THEN ids[2] IN (FROM known_cards)
        WHEN 'receipt_lines' THEN ids[1] IN (FROM known_receipts) AND ids[2] IN (FROM known_skus)
    END THEN 'missing_parent'
    WHEN target_table = 'receipts' AND ids[5] NOT IN (FROM known_stores) THEN 'unknown_store'
    ELSE 'loaded'
END AS verdict
FROM screened_records
