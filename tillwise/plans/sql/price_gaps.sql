SELECT
    transaction_store_id, sku_id,
    CASE
        WHEN sku_retail_price IS NULL THEN 'no_price'
        WHEN sku_retail_price = 0 THEN 'zero_retail'
        WHEN sku_retail_price < sku_purchase_price THEN 'below_cost'
    END AS problem,
    count(*) AS line_count,
    count(DISTINCT transaction_id) AS receipt_count,
    sum(sku_summ_paid)::DOUBLE AS summ_paid,
    max(transaction_datetime) AS last_sold
FROM receipt_lines
JOIN receipts USING (transaction_id)
LEFT JOIN store_prices USING (transaction_store_id, sku_id)
WHERE problem IS NOT NULL
GROUP BY ALL
