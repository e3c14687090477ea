-- uses: purchase_intervals
SELECT customer_id, group_id, transaction_id, interval_deviations
FROM purchase_intervals
WHERE group_id IS NOT NULL
