-- uses: primary_store_depths ranked_groups
SELECT DISTINCT ON (customer_id, group_id)
    customer_id, group_id, sku_id, sku_name, margin, ratio, offer_discount_depth
FROM primary_store_depths
NATURAL JOIN (
    SELECT customer_id, group_id
    FROM ranked_groups
    WHERE group_churn_rate <= 3 AND group_stability_index < 0.35
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_rank) <= 5
)
ORDER BY customer_id, group_id, margin DESC, sku_id
