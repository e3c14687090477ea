-- uses: group_discounts
SELECT customer_id, group_id, group_minimum_discount FROM group_discounts
