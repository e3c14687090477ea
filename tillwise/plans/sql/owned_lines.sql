-- Customers' lines with their group, which is null for an unknown product.
-- uses: owned_receipts
SELECT *
FROM owned_receipts
JOIN receipt_lines USING (transaction_id)
LEFT JOIN skus USING (sku_id)
