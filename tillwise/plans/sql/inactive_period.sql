-- uses: churn_segment
SELECT customer_id, customer_inactive_period FROM churn_segment
