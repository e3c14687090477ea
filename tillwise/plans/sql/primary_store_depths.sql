-- Products bought at the primary store that can be offered, with the depth of that offer.
-- uses: primary_store_sku_margin sku_share
SELECT *, 5 * ceil(least(margin * ratio / sku_retail_price, 2.5)) AS offer_discount_depth
FROM primary_store_sku_margin NATURAL JOIN sku_share
WHERE sku_retail_price <> 0 AND ratio <= 100
