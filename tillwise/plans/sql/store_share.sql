-- uses: owned_receipts
SELECT
    customer_id, transaction_store_id, transaction_datetime,
    visits / nullif(sum(visits) OVER (PARTITION BY customer_id), 0) AS transaction_share
FROM (
    SELECT customer_id, transaction_store_id, transaction_datetime, count(transaction_id) AS visits
    FROM customers
    LEFT JOIN owned_receipts USING (customer_id)
    GROUP BY ALL
)
