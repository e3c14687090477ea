-- uses: visit_spans
SELECT customer_id, active_seconds / (86400 * receipt_count) AS customer_frequency
FROM visit_spans
