-- Frequent sets grow by one larger group at a time, each with the receipts that hold it.
WITH RECURSIVE members AS (
    SELECT DISTINCT transaction_id, group_id, count(DISTINCT transaction_id) OVER () AS baskets
    FROM receipt_lines
    JOIN skus USING (sku_id)
), held AS (
    SELECT transaction_id, [group_id] AS ids, baskets FROM members
    UNION ALL
    SELECT transaction_id, list_append(ids, group_id), held.baskets
    FROM held
    JOIN members USING (transaction_id)
    WHERE group_id > ids[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY ids, group_id) >= held.baskets
)
SELECT
    array_to_string(ids, ',') AS group_ids,
    len(ids) AS set_size,
    count(*) AS basket_count,
    count(*) / baskets AS support
FROM held
WHERE len(ids) > 1
GROUP BY ids, baskets
