-- uses: group_discounts
SELECT customer_id, group_id, group_discount_share FROM group_discounts
