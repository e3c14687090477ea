-- uses: unpriced_history
SELECT customer_id, 1.15 * avg(group_summ) AS required_check_measure
FROM (
    FROM unpriced_history
    ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC NULLS LAST,
        group_id NULLS LAST, customer_id
    LIMIT 100
)
GROUP BY customer_id
