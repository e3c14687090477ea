-- uses: pair_spans
SELECT
    customer_id, group_id,
    idle / 86400 AS days_since_purchase,
    idle * line_count / span_seconds AS group_churn_rate
FROM (
    SELECT *, if(
        group_id IS NULL,
        NULL,
        epoch((SELECT max(analysis_formation) FROM analysis_date) - last_time)
    ) AS idle
    FROM pair_spans
)
