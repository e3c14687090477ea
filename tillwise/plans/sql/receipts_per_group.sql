-- The number of customers' receipts that hold each group.
-- uses: owned_lines
SELECT group_id, count(DISTINCT transaction_id) AS group_receipts FROM owned_lines GROUP BY group_id
