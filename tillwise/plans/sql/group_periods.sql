-- uses: pair_spans
SELECT
    customer_id, group_id,
    first_time AS first_group_purchase_date,
    last_time AS last_group_purchase_date,
    if(group_id IS NULL, NULL, line_count) AS group_purchase_count,
    span_seconds / 86400 / line_count AS group_frequency,
    if(group_id IS NULL, NULL, least_rate) AS group_minimum_discount
FROM pair_spans
