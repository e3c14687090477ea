-- uses: owned_lines
SELECT DISTINCT
    customer_id, transaction_store_id, sku_id, sku_name, group_id,
    sku_retail_price::DECIMAL(38, 13) - sku_purchase_price AS margin,
    sku_retail_price, sku_purchase_price
FROM owned_lines NATURAL JOIN store_prices
WHERE group_id IS NOT NULL
