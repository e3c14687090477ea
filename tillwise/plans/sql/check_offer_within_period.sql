-- uses: unpriced_history reward_group
SELECT customer_id, required_check_measure, group_name, offer_discount_depth
FROM (
    SELECT customer_id, 1.15 * avg(group_summ) AS required_check_measure
    FROM unpriced_history
    WHERE group_summ IS NOT NULL
        AND transaction_datetime::DATE BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
    GROUP BY customer_id
)
NATURAL JOIN reward_group
NATURAL JOIN sku_groups
