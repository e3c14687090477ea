-- Each step judges its tables' records, and knows an id if its whole file is good.
-- uses: screened_records
WITH roots AS (
    SELECT *, fault IS NULL AS good
    FROM screened_records
    WHERE target_table IN ('sku_groups', 'customers', 'analysis_date')
), known_roots AS (
    SELECT 'sku_groups' AS parent, group_id AS id FROM sku_groups
    UNION SELECT 'customers', customer_id FROM customers
    UNION
    SELECT target_table, ids[1]
    FROM roots
    QUALIFY bool_and(good) OVER (PARTITION BY file_name, target_table)
), new_skus AS (
    SELECT *, fault IS NULL AND ids[3] IN (SELECT id FROM known_roots WHERE parent = 'sku_groups')
        AS good
    FROM screened_records
    WHERE target_table = 'skus'
), known_skus AS (
    SELECT sku_id FROM skus
    UNION SELECT ids[1] FROM new_skus QUALIFY bool_and(good) OVER (PARTITION BY file_name)
), new_cards AS (
    SELECT *, fault IS NULL AND ids[2] IN (SELECT id FROM known_roots WHERE parent = 'customers')
        AS good
    FROM screened_records
    WHERE target_table = 'cards'
), known_cards AS (
    SELECT customer_card_id FROM cards
    UNION SELECT ids[1] FROM new_cards QUALIFY bool_and(good) OVER (PARTITION BY file_name)
), new_prices AS (
    SELECT *, fault IS NULL AND ids[2] IN (FROM known_skus) AS good
    FROM screened_records
    WHERE target_table = 'store_prices'
), known_stores AS (
    SELECT transaction_store_id FROM store_prices
    UNION SELECT ids[1] FROM new_prices QUALIFY bool_and(good) OVER (PARTITION BY file_name)
), new_receipts AS (
    SELECT *, fault IS NULL AND ids[2] IN (FROM known_cards) AND ids[5] IN (FROM known_stores)
        AS good
    FROM screened_records
    WHERE target_table = 'receipts'
), known_receipts AS (
    SELECT transaction_id FROM receipts
    UNION SELECT ids[1] FROM new_receipts QUALIFY bool_and(good) OVER (PARTITION BY file_name)
), new_lines AS (
    SELECT *, fault IS NULL AND ids[1] IN (FROM known_receipts) AND ids[2] IN (FROM known_skus)
        AS good
    FROM screened_records
    WHERE target_table = 'receipt_lines'
), judged AS (
    FROM roots UNION ALL FROM new_skus UNION ALL FROM new_cards
    UNION ALL FROM new_prices UNION ALL FROM new_receipts UNION ALL FROM new_lines
), stored (target_table, stored_rows) AS (
    SELECT 'sku_groups', count(*) FROM sku_groups
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'skus', count(*) FROM skus
    UNION ALL SELECT 'cards', count(*) FROM cards
    UNION ALL SELECT 'store_prices', count(*) FROM store_prices
    UNION ALL SELECT 'analysis_date', count(*) FROM analysis_date
    UNION ALL SELECT 'receipts', count(*) FROM receipts
    UNION ALL SELECT 'receipt_lines', count(*) FROM receipt_lines
)
SELECT
    file_name, target_table,
    count(good) AS data_records,
    count(*) FILTER (NOT good) AS bad_records,
    bad_records = 0 AS loaded,
    (stored_rows + sum(if(loaded, data_records, 0)) OVER (PARTITION BY target_table))::BIGINT
        AS table_rows
FROM import_records
JOIN stored USING (target_table)
LEFT JOIN judged USING (record_id, file_name, target_table)
WHERE field_delimiter IN (',', chr(9))
GROUP BY file_name, target_table, stored_rows
