-- The true counts that approx_sku_share estimates.
SELECT DISTINCT
    sku_id,
    group_id,
    count(DISTINCT transaction_id) OVER (PARTITION BY sku_id) AS sku_receipts,
    count(DISTINCT transaction_id) OVER (PARTITION BY group_id) AS group_receipts
FROM receipt_lines
JOIN skus USING (sku_id)
