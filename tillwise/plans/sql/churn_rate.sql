-- uses: churn_segment
SELECT customer_id, customer_churn_rate FROM churn_segment
