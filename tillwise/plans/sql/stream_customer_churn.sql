-- uses: average_check visit_frequency churn_segment
SELECT
    customer_id, receipt_count, customer_average_check, last_visit, customer_frequency,
    customer_churn_rate, customer_churn_segment
FROM average_check NATURAL JOIN visit_spans NATURAL JOIN visit_frequency NATURAL JOIN churn_segment
