-- uses: costed_history group_churn churn_segment
SELECT
    customer_id, group_id,
    count(*) AS receipt_count,
    group_churn_rate,
    ifnull(sum(margin), 0)::DOUBLE AS past_margin,
    row_number() OVER (PARTITION BY customer_id ORDER BY ifnull(sum(margin), 0) DESC, group_id)
        AS priority
FROM costed_history NATURAL JOIN group_churn NATURAL JOIN churn_segment
WHERE customer_churn_segment = 'Low' AND group_churn_rate > 5
GROUP BY customer_id, group_id, group_churn_rate
HAVING count(*) >= 3
