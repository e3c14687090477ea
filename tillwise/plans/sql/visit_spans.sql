-- Every customer's number of receipts, last visit and seconds from the first visit to it.
-- uses: owned_receipts
SELECT
    customer_id,
    count(transaction_id) AS receipt_count,
    max(transaction_datetime) AS last_visit,
    epoch(max(transaction_datetime) - min(transaction_datetime)) AS active_seconds
FROM customers
LEFT JOIN owned_receipts USING (customer_id)
GROUP BY customer_id
