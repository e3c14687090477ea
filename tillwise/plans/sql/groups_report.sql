-- uses: group_metrics costed_history
SELECT
    customer_id, group_id, group_affinity_index, group_churn_rate, group_stability_index,
    ifnull(margin, 0)::DOUBLE AS group_margin,
    group_metrics.group_discount_share, group_metrics.group_minimum_discount,
    weighted_paid_ratio AS group_average_discount
FROM customers
LEFT JOIN group_metrics USING (customer_id)
LEFT JOIN group_discounts USING (customer_id, group_id)
LEFT JOIN (
    SELECT customer_id, group_id, sum(margin) AS margin
    FROM costed_history
    WHERE epoch((SELECT max(analysis_formation) FROM analysis_date) - transaction_datetime)
        BETWEEN 0 AND 5000 * 86400
    GROUP BY ALL
) USING (customer_id, group_id)
