-- uses: stream_receipt_changes
SELECT * EXCLUDE deleted FROM stream_receipt_changes WHERE NOT deleted
UNION ALL BY NAME
FROM receipts ANTI JOIN stream_receipt_changes USING (transaction_id)
