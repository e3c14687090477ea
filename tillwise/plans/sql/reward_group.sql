-- uses: reward_candidates
SELECT DISTINCT ON (customer_id) customer_id, group_id, offer_discount_depth
FROM reward_candidates
WHERE group_churn_rate <= 1 AND average_margin * 20 >= average_margin * offer_discount_depth
ORDER BY customer_id, group_rank
