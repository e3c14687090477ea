-- uses: customer_profile
SELECT customer_id, customer_segment FROM customer_profile SEMI JOIN cards USING (customer_id)
