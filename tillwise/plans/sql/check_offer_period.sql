-- uses: check_target_period reward_group
SELECT customer_id, required_check_measure, group_name, offer_discount_depth
FROM check_target_period NATURAL JOIN reward_group NATURAL JOIN sku_groups
