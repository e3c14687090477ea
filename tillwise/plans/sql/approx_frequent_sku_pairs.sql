-- uses: product_pairs
SELECT sku_id AS sku_a, companion_sku_id AS sku_b, joint_baskets, total_baskets
FROM (
    SELECT *, (SELECT count(DISTINCT transaction_id) FROM receipt_lines) AS total_baskets
    FROM product_pairs
)
WHERE sku_a < sku_b AND 500 * joint_baskets >= total_baskets
