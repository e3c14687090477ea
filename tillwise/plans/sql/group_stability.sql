-- uses: purchase_gaps pair_spans
SELECT
    customer_id, group_id,
    ifnull(sum(abs(gap * line_count - span_seconds)) / (count(gap) * span_seconds), 1)
        AS group_stability_index
FROM purchase_gaps
JOIN pair_spans USING (customer_id, group_id)
GROUP BY customer_id, group_id, span_seconds
