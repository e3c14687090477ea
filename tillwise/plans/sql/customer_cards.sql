SELECT customer_id, string_agg(customer_card_id, ',' ORDER BY customer_card_id) AS customer_cards
FROM cards
JOIN customers USING (customer_id)
GROUP BY customer_id
