-- uses: owned_lines
SELECT
    customer_id, group_id, group_receipts,
    count(*) AS span_receipts,
    group_receipts / count(*) AS group_affinity_index,
    (epoch(last_time - first_time) / 86400 + 1) / group_receipts AS group_frequency
FROM (
    SELECT
        customer_id, group_id,
        count(DISTINCT transaction_id) AS group_receipts,
        min(transaction_datetime) AS first_time,
        max(transaction_datetime) AS last_time
    FROM owned_lines
    WHERE group_id IS NOT NULL AND transaction_datetime IS NOT NULL
    GROUP BY ALL
)
JOIN owned_receipts USING (customer_id)
WHERE transaction_datetime BETWEEN first_time AND last_time
GROUP BY customer_id, group_id, group_receipts, first_time, last_time
