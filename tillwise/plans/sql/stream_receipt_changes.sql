SELECT DISTINCT ON (transaction_id)
    transaction_id,
    if(deleted, NULL, customer_card_id) AS customer_card_id,
    if(deleted, NULL, transaction_summ) AS transaction_summ,
    if(deleted, NULL, date_trunc('second', transaction_datetime + INTERVAL 500 MILLISECOND))
        AS transaction_datetime,
    if(deleted, NULL, transaction_store_id) AS transaction_store_id,
    change_id,
    deleted
FROM (SELECT *, change_kind = 'delete' AS deleted FROM receipt_changes)
WHERE (deleted AND transaction_id NOT IN (SELECT transaction_id FROM receipt_lines)) OR (
    change_kind IN ('insert', 'update')
    AND transaction_summ IS NOT NULL
    AND customer_card_id IN (SELECT customer_card_id FROM cards)
    AND transaction_store_id IN (SELECT transaction_store_id FROM store_prices)
)
ORDER BY transaction_id, change_id DESC
