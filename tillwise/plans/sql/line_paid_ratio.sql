-- uses: owned_lines
SELECT customer_id, group_id, avg(paid_ratio) OVER pair AS group_average_discount
FROM (SELECT *, sku_summ_paid / nullif(sku_summ, 0) AS paid_ratio FROM owned_lines)
WHERE sku_discount <> 0
WINDOW pair AS (PARTITION BY customer_id, group_id)
