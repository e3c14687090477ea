-- Each customer's ten latest dated receipts.
-- uses: owned_receipts
SELECT *
FROM owned_receipts
WHERE transaction_datetime IS NOT NULL
QUALIFY 10 >= row_number() OVER (
    PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC
)
