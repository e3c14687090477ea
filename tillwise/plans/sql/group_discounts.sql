-- uses: owned_lines
SELECT
    customer_id, group_id,
    avg(discounted::INT) AS group_discount_share,
    min(rate) FILTER (rate > 0) AS group_minimum_discount,
    avg(paid_ratio) FILTER (discounted AND dated) AS mean_paid_ratio,
    sum(sku_summ_paid) FILTER (discounted) / nullif(sum(sku_summ) FILTER (discounted), 0)
        AS weighted_paid_ratio
FROM (
    SELECT
        *,
        sku_discount <> 0 AS discounted,
        transaction_datetime IS NOT NULL AS dated,
        sku_discount / nullif(sku_summ, 0) AS rate,
        sku_summ_paid / nullif(sku_summ, 0) AS paid_ratio
    FROM owned_lines
)
WHERE group_id IS NOT NULL
GROUP BY ALL
