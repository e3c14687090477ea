-- uses: group_periods group_discount_share
SELECT * EXCLUDE group_minimum_discount, group_minimum_discount
FROM group_periods NATURAL JOIN group_discount_share
