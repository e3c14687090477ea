-- uses: owned_receipts
WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', min(transaction_datetime))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM owned_receipts
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, transaction_datetime) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(transaction_summ)::DOUBLE AS receipts_summ
FROM owned_receipts NATURAL JOIN members
WHERE transaction_datetime IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
