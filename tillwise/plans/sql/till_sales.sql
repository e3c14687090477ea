-- Inserted receipts with a sum and a time, each change once.
SELECT DISTINCT *
FROM receipt_changes
WHERE change_kind = 'insert' AND transaction_summ IS NOT NULL AND transaction_datetime IS NOT NULL
