-- uses: owned_receipts
SELECT customer_id, avg(transaction_summ) AS customer_average_check
FROM owned_receipts
GROUP BY customer_id
