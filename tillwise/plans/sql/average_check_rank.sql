-- Means are compared as integers with 26 decimal places.
-- uses: owned_receipts
SELECT
    customer_id,
    avg(transaction_summ) AS customer_average_check,
    rank() OVER (
        ORDER BY (sum(transaction_summ) * 10000000000000)::HUGEINT * 10000000000000 // count(*) DESC
    ) AS avg_check_rank
FROM owned_receipts
GROUP BY customer_id
