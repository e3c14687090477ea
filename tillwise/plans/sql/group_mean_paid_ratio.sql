-- uses: group_discounts
SELECT customer_id, group_id, mean_paid_ratio FROM group_discounts
