-- uses: line_depths
SELECT
    group_id,
    depth::BIGINT AS depth_band,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(sku_amount)::DOUBLE AS units,
    count(*) / sum(count(*)) OVER (PARTITION BY group_id) AS line_share,
    ifnull(sum(sku_summ_paid - sku_purchase_price::DECIMAL(19, 13) * sku_amount), 0)::DOUBLE
        AS margin
FROM line_depths
LEFT JOIN store_prices USING (transaction_store_id, sku_id)
WHERE sku_summ > 0
GROUP BY group_id, depth
