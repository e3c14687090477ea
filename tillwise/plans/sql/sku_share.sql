-- uses: primary_store_sku_margin purchase_lines receipts_per_group
WITH named AS (
    SELECT customer_id, group_id, sku_name, list(sku_id ORDER BY sku_id) AS sku_ids
    FROM primary_store_sku_margin
    GROUP BY ALL
), counted AS (
    SELECT sku_ids, count(DISTINCT transaction_id) AS sku_receipts
    FROM (SELECT DISTINCT sku_ids, unnest(sku_ids) AS sku_id FROM named)
    JOIN purchase_lines USING (sku_id)
    GROUP BY sku_ids
)
SELECT
    customer_id, group_id, sku_name, sku_receipts, group_receipts,
    sku_receipts / group_receipts AS ratio
FROM named NATURAL JOIN counted NATURAL JOIN receipts_per_group
