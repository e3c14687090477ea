-- uses: reward_candidates costed_history
SELECT DISTINCT ON (customer_id)
    customer_id, group_id, earned / listed AS margin_rate, offer_discount_depth
FROM reward_candidates
NATURAL JOIN (
    SELECT customer_id, group_id, sum(margin) AS earned, sum(group_summ) AS listed
    FROM costed_history
    WHERE group_cost IS NOT NULL
    GROUP BY ALL
)
WHERE group_churn_rate <= 1
    AND listed > 0
    AND (offer_discount_depth::BIGINT * listed)::DECIMAL(38, 26) <= 20 * earned
ORDER BY customer_id, group_rank
