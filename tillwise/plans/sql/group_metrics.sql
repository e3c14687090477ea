-- uses: group_affinity group_churn group_stability group_discounts
SELECT
    customer_id, group_id, group_affinity_index, group_churn_rate, group_stability_index,
    group_discount_share, group_minimum_discount, mean_paid_ratio AS group_average_discount
FROM group_affinity
NATURAL JOIN group_churn
NATURAL JOIN group_stability
NATURAL JOIN group_discounts
