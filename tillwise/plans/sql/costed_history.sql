-- The purchase history with exact amounts.
-- uses: purchase_lines
SELECT
    customer_id, transaction_id, transaction_datetime, group_id,
    sum(sku_purchase_price::DECIMAL(19, 13) * sku_amount) AS group_cost,
    sum(sku_summ) AS group_summ,
    sum(sku_summ_paid) AS summ_paid,
    summ_paid::DECIMAL(38, 26) - group_cost AS margin
FROM purchase_lines
GROUP BY customer_id, transaction_id, transaction_datetime, group_id
