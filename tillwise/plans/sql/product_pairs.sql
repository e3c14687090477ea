-- For two different products in either order, the number of receipts that hold both.
WITH members AS (SELECT DISTINCT transaction_id, sku_id FROM receipt_lines)
SELECT own.sku_id, other.sku_id AS companion_sku_id, count(*) AS joint_baskets
FROM members AS own
JOIN members AS other USING (transaction_id)
WHERE own.sku_id <> other.sku_id
GROUP BY ALL
