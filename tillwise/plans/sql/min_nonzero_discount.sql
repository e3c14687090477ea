-- uses: group_periods
SELECT customer_id, group_id, group_minimum_discount FROM group_periods WHERE group_id IS NOT NULL
