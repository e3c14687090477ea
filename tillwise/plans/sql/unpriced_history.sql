-- The purchase history without costs, with exact amounts.
-- uses: padded_lines
SELECT
    customer_id, transaction_id, transaction_datetime, group_id,
    sum(sku_summ) AS group_summ,
    sum(sku_summ_paid) AS summ_paid
FROM padded_lines
GROUP BY ALL
