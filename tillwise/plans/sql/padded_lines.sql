-- Lines, plus a row for each customer, card and receipt that leads to none.
SELECT
    customer_id, transaction_id, transaction_datetime, transaction_store_id, group_id,
    sku_id, sku_amount, sku_summ, sku_summ_paid, sku_discount
FROM customers
LEFT JOIN cards USING (customer_id)
LEFT JOIN receipts USING (customer_card_id)
LEFT JOIN receipt_lines USING (transaction_id)
LEFT JOIN skus USING (sku_id)
