-- uses: any_store_sku_margin primary_store
SELECT any_store_sku_margin.*
FROM any_store_sku_margin NATURAL JOIN primary_store
WHERE transaction_store_id = customer_primary_store
