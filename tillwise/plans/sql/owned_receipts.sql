-- Receipts that reach a customer through their card.
SELECT customer_id, receipts.*
FROM receipts
JOIN cards USING (customer_card_id)
JOIN customers USING (customer_id)
