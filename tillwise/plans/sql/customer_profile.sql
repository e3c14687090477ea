-- uses: average_check_segment visit_frequency_segment churn_segment primary_store
SELECT
    customer_id, customer_average_check, customer_average_check_segment, customer_frequency,
    customer_frequency_segment, customer_inactive_period, customer_churn_rate,
    customer_churn_segment, min(segment_id) AS customer_segment, customer_primary_store
FROM visit_frequency_segment
JOIN churn_segment USING (customer_id)
JOIN primary_store USING (customer_id)
LEFT JOIN average_check_segment USING (customer_id)
LEFT JOIN segments
    ON average_check = customer_average_check_segment
    AND frequency_of_purchases = customer_frequency_segment
    AND churn_probability = customer_churn_segment
GROUP BY ALL
