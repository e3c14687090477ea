-- uses: till_sales customer_profile
SELECT
    window_start, customer_segment,
    count(*) AS receipt_count,
    avg(transaction_summ) AS average_check
FROM (SELECT *, transaction_datetime::DATE - unnest(range(7))::INT AS window_start FROM till_sales)
JOIN cards USING (customer_card_id)
JOIN customer_profile USING (customer_id)
WHERE changed_at <= transaction_datetime + INTERVAL 48 HOUR
GROUP BY ALL
