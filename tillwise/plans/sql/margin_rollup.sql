-- uses: purchase_lines
SELECT
    CASE grouping(month_start, transaction_store_id, group_id)
        WHEN 0 THEN 'group' WHEN 1 THEN 'store' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    month_start, transaction_store_id, group_id,
    count(DISTINCT transaction_id) AS receipt_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(sku_summ_paid)::DOUBLE AS summ_paid,
    sum(sku_discount)::DOUBLE AS discount,
    ifnull(sum(sku_summ_paid - sku_purchase_price::DECIMAL(19, 13) * sku_amount), 0)::DOUBLE
        AS margin,
    count(*) - count(sku_purchase_price) AS unpriced_lines
FROM (SELECT *, date_trunc('month', transaction_datetime)::DATE AS month_start FROM purchase_lines)
WHERE month_start IS NOT NULL AND group_id IS NOT NULL
GROUP BY ROLLUP (month_start, transaction_store_id, group_id)
HAVING count(*) > 0
