-- Price revisions with both prices, a date and a known product; the last one for each date.
SELECT DISTINCT ON (transaction_store_id, sku_id, valid_from) *
FROM price_changes
SEMI JOIN skus USING (sku_id)
WHERE sku_purchase_price IS NOT NULL AND sku_retail_price IS NOT NULL AND valid_from IS NOT NULL
ORDER BY transaction_store_id, sku_id, valid_from, change_id DESC
