SELECT
    group_id,
    count(*) AS line_count,
    if(max(x) - min(x) > 1e-14, regr_intercept(y, x), NULL) AS intercept,
    if(max(x) - min(x) > 1e-14, regr_slope(y, x), NULL) AS slope,
    exp(slope / 10) AS quantity_factor
FROM (
    SELECT group_id, sku_discount / sku_summ AS x, ln(sku_amount) AS y
    FROM receipt_lines
    JOIN skus USING (sku_id)
    WHERE sku_amount > 0 AND sku_summ > 0 AND sku_discount BETWEEN 0 AND sku_summ
)
GROUP BY group_id
