-- uses: product_pairs
WITH holding AS (
    SELECT sku_id, count(DISTINCT transaction_id) AS baskets FROM receipt_lines GROUP BY sku_id
)
SELECT
    own.sku_id,
    companion_sku_id,
    row_number() OVER (PARTITION BY own.sku_id ORDER BY joint_baskets DESC, companion_sku_id)
        AS companion_rank,
    joint_baskets,
    joint_baskets / own.baskets AS confidence,
    confidence * (SELECT count(DISTINCT transaction_id) FROM receipt_lines) / other.baskets AS lift
FROM product_pairs
JOIN holding AS own ON own.sku_id = product_pairs.sku_id
JOIN holding AS other ON other.sku_id = companion_sku_id
QUALIFY companion_rank <= 5
