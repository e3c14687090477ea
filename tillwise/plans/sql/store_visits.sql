-- Per customer and store: visits, the place of the latest, and whether it has the last three.
-- uses: transaction_recency
SELECT
    customer_id, transaction_store_id,
    count(*) AS visits,
    min(rn) AS latest,
    count(*) FILTER (rn <= 3) = 3 AS has_last_three
FROM transaction_recency
WHERE transaction_store_id IS NOT NULL
GROUP BY ALL
