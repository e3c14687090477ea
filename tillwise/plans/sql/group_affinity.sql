-- uses: pair_spans unpriced_history
SELECT
    pair.customer_id, pair.group_id,
    line_count AS group_purchase_count,
    count(history.transaction_id) AS total_transactions,
    line_count / nullif(total_transactions, 0) AS group_affinity_index
FROM pair_spans AS pair
LEFT JOIN unpriced_history AS history
    ON history.customer_id = pair.customer_id
    AND transaction_datetime BETWEEN first_time AND last_time
WHERE pair.group_id IS NOT NULL
GROUP BY pair.customer_id, pair.group_id, line_count
