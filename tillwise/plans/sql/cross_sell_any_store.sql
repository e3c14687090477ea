-- uses: any_store_sku_margin sku_share_integer
SELECT customer_id, sku_name, least(30 * margin / sku_retail_price, 6) AS offer_discount_depth
FROM any_store_sku_margin NATURAL JOIN sku_share_integer
WHERE ratio <= 100 AND sku_retail_price <> 0
GROUP BY customer_id, sku_name, sku_retail_price, margin
