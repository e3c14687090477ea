-- uses: primary_store_depths stable_group_sample
SELECT customer_id, sku_name, offer_discount_depth
FROM primary_store_depths NATURAL JOIN stable_group_sample
