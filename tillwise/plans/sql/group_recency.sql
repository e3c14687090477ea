-- uses: group_churn
SELECT customer_id, group_id, days_since_purchase FROM group_churn
