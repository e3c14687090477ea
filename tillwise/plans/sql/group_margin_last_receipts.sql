-- uses: costed_history last_ten_receipts
SELECT
    customer_id, group_id,
    count(*) FILTER (kept) AS recent_receipts,
    ifnull(sum(margin) FILTER (kept), 0)::DOUBLE AS group_margin
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM last_ten_receipts) AS kept
    FROM costed_history
)
WHERE group_id IS NOT NULL
GROUP BY ALL
