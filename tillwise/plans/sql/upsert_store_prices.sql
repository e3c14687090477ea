-- uses: valid_price_changes
SELECT DISTINCT ON (transaction_store_id, sku_id)
    transaction_store_id, sku_id, sku_purchase_price, sku_retail_price, change_id
FROM (
    FROM store_prices
    UNION ALL BY NAME
    FROM valid_price_changes WHERE valid_from <= (SELECT max(analysis_formation) FROM analysis_date)
)
ORDER BY transaction_store_id, sku_id, valid_from DESC NULLS LAST
