-- Each history row with the seconds to the next one of its customer and group.
-- uses: unpriced_history
SELECT *, epoch(
    lead(transaction_datetime) OVER (
        PARTITION BY customer_id, group_id ORDER BY transaction_datetime NULLS LAST, transaction_id
    ) - transaction_datetime
) AS gap
FROM unpriced_history
