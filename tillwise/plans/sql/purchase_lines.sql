-- uses: padded_lines
SELECT
    customer_id, transaction_id, transaction_datetime, line.transaction_store_id, group_id,
    sku_amount, price.sku_id, sku_retail_price, sku_purchase_price,
    sku_summ_paid, sku_summ, sku_discount
FROM padded_lines AS line
LEFT JOIN (FROM store_prices SEMI JOIN skus USING (sku_id)) AS price
    ON price.transaction_store_id = line.transaction_store_id AND price.sku_id = line.sku_id
