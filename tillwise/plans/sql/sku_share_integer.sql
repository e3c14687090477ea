-- uses: any_store_sku_margin irregular_group_sample purchase_lines receipts_per_group
SELECT customer_id, group_id, sku_name, count(DISTINCT transaction_id) // group_receipts AS ratio
FROM any_store_sku_margin
NATURAL JOIN irregular_group_sample
NATURAL JOIN receipts_per_group
NATURAL JOIN (SELECT sku_id, transaction_id FROM purchase_lines)
GROUP BY customer_id, group_id, sku_name, group_receipts
