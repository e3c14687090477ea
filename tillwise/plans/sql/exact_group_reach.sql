-- The true counts that approx_group_reach estimates.
-- uses: owned_lines
WITH visits AS (
    SELECT
        group_id,
        date_trunc('month', transaction_datetime)::DATE AS month_start,
        customer_id,
        count(*) AS lines
    FROM owned_lines
    WHERE group_id IS NOT NULL AND transaction_datetime IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT group_id, month_start, sum(lines)::BIGINT AS line_count, count(*) AS month_customers
    FROM visits
    GROUP BY ALL
)
SELECT months.*, count(DISTINCT customer_id) AS year_customers
FROM months
JOIN visits USING (group_id)
WHERE date_diff('month', visits.month_start, months.month_start) BETWEEN 0 AND 11
GROUP BY ALL
