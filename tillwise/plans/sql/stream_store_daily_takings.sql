-- uses: till_sales
SELECT
    transaction_store_id,
    transaction_datetime::DATE AS sale_date,
    count(*) AS receipt_count,
    sum(transaction_summ) AS takings,
    avg(transaction_summ) AS average_check
FROM till_sales
SEMI JOIN store_prices USING (transaction_store_id)
GROUP BY ALL
