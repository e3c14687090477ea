-- uses: purchase_gaps pair_spans
SELECT
    customer_id, group_id, transaction_id, transaction_datetime,
    gap / 86400 AS date_difference,
    abs(gap * line_count / span_seconds - 1) AS interval_deviations
FROM purchase_gaps
LEFT JOIN pair_spans USING (customer_id, group_id)
