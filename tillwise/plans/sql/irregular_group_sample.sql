-- uses: group_churn group_stability
SELECT customer_id, group_id
FROM group_churn NATURAL JOIN group_stability
WHERE group_churn_rate < 3 AND group_stability_index > 0.5
ORDER BY group_id DESC, customer_id
LIMIT 5
