-- uses: owned_receipts
SELECT
    customer_id,
    transaction_store_id,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC
    ) AS rn
FROM customers
LEFT JOIN owned_receipts USING (customer_id)
