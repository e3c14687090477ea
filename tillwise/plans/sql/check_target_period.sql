-- uses: unpriced_history
SELECT customer_id, 1.15 * avg(group_summ) AS required_check_measure
FROM unpriced_history
GROUP BY customer_id
