SELECT
    transaction_id, transaction_store_id, transaction_summ,
    count(sku_id) AS line_count,
    ifnull(sum(sku_summ), 0) AS lines_summ,
    transaction_summ - lines_summ AS difference,
    count(*) FILTER (sku_summ_paid::DECIMAL(38, 13) + sku_discount <> sku_summ) AS unbalanced_lines
FROM receipts
LEFT JOIN receipt_lines USING (transaction_id)
GROUP BY transaction_id, transaction_store_id, transaction_summ
HAVING line_count = 0 OR difference <> 0 OR unbalanced_lines > 0
