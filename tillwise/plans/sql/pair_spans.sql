-- Per customer and group, the null group too: rows, first and last time, and that span plus a day.
-- uses: padded_lines
SELECT
    customer_id, group_id,
    count(*) AS line_count,
    min(transaction_datetime) AS first_time,
    max(transaction_datetime) AS last_time,
    epoch(last_time - first_time) + 86400 AS span_seconds,
    min(nullif(sku_discount, 0) / nullif(sku_summ, 0)) AS least_rate
FROM padded_lines
GROUP BY customer_id, group_id
