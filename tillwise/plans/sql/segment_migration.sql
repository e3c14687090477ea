-- uses: owned_receipts
WITH cutoffs AS (
    SELECT
        customer_id,
        unnest(generate_series(latest - INTERVAL 12 MONTH, latest, INTERVAL 1 MONTH)) AS cutoff
    FROM (
        SELECT *, (SELECT date_trunc('month', max(analysis_formation)) FROM analysis_date) AS latest
        FROM customers
    )
), measures AS (
    SELECT
        cutoffs.customer_id, cutoff,
        nullif(count(transaction_id), 0) AS visits,
        (sum(transaction_summ) * 10000000000000)::HUGEINT * 10000000000000 // visits AS mean_check,
        epoch(max(transaction_datetime) - min(transaction_datetime)) AS active,
        epoch(cutoff - max(transaction_datetime)) AS idle
    FROM cutoffs
    LEFT JOIN owned_receipts AS receipt
        ON receipt.customer_id = cutoffs.customer_id AND transaction_datetime < cutoff
    GROUP BY cutoffs.customer_id, cutoff
), ranked AS (
    SELECT
        *,
        100 * rank() OVER (PARTITION BY cutoff ORDER BY mean_check DESC NULLS LAST)
            / count(visits) OVER (PARTITION BY cutoff) AS check_percent,
        100 * rank() OVER (PARTITION BY cutoff ORDER BY active / visits NULLS LAST)
            / count(*) OVER (PARTITION BY cutoff) AS visit_percent,
        if(active > 0, idle * visits / active, idle / 86400) AS churn
    FROM measures
), numbered AS (
    SELECT customer_id, cutoff, min(segment_id) FILTER (visits > 0) AS current_segment
    FROM ranked
    LEFT JOIN segments
        ON average_check = if(check_percent <= 10, 'High', if(check_percent <= 35, 'Medium', 'Low'))
        AND frequency_of_purchases
            = if(visit_percent <= 10, 'Often', if(visit_percent <= 35, 'Occasionally', 'Rarely'))
        AND churn_probability = if(churn <= 2, 'Low', if(churn <= 5, 'Medium', 'High'))
    GROUP BY ALL
)
SELECT
    later.cutoff::DATE AS month_start,
    earlier.current_segment AS previous_segment,
    later.current_segment,
    count(*) AS customer_count
FROM numbered AS earlier
JOIN numbered AS later
    ON later.customer_id = earlier.customer_id AND later.cutoff = earlier.cutoff + INTERVAL 1 MONTH
GROUP BY ALL
