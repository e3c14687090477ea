-- uses: visit_spans
SELECT
    customer_id,
    idle / 86400 AS customer_inactive_period,
    if(active_seconds > 0, idle * receipt_count / active_seconds, idle / 86400)
        AS customer_churn_rate,
    CASE
        WHEN customer_churn_rate > 5 THEN 'High'
        WHEN customer_churn_rate > 2 THEN 'Medium'
        WHEN customer_churn_rate >= 0 THEN 'Low'
    END AS customer_churn_segment
FROM (
    SELECT *, abs(epoch((SELECT max(analysis_formation) FROM analysis_date) - last_visit)) AS idle
    FROM visit_spans
)
