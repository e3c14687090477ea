-- uses: owned_receipts
WITH offers AS (
    SELECT DISTINCT
        offer_id, campaign_id, customer_id, sent_at, held_back, date_trunc('month', sent_at) AS cutoff
    FROM offer_log SEMI JOIN customers USING (customer_id)
    WHERE sent_at + INTERVAL 30 DAY <= (SELECT max(analysis_formation) FROM analysis_date)
), measures AS (
    SELECT
        customer_id, cutoff,
        count(*) AS visits,
        (sum(transaction_summ) * 10000000000000)::HUGEINT * 10000000000000 // visits AS mean_check,
        epoch(max(transaction_datetime) - min(transaction_datetime)) AS active,
        epoch(cutoff - max(transaction_datetime)) AS idle
    FROM owned_receipts JOIN (SELECT DISTINCT cutoff FROM offers) ON transaction_datetime < cutoff
    GROUP BY customer_id, cutoff
), ranked AS (
    SELECT
        *,
        100 * rank() OVER (PARTITION BY cutoff ORDER BY mean_check DESC)
            / count(*) OVER (PARTITION BY cutoff) AS check_percent,
        100 * rank() OVER (PARTITION BY cutoff ORDER BY active / visits)
            / (SELECT count(*) FROM customers) AS visit_percent,
        if(active > 0, idle * visits / active, idle / 86400) AS churn
    FROM measures
), numbered AS (
    SELECT customer_id, cutoff, min(segment_id) AS customer_segment
    FROM ranked
    JOIN segments
        ON average_check = if(check_percent <= 10, 'High', if(check_percent <= 35, 'Medium', 'Low'))
        AND frequency_of_purchases
            = if(visit_percent <= 10, 'Often', if(visit_percent <= 35, 'Occasionally', 'Rarely'))
        AND churn_probability = if(churn <= 2, 'Low', if(churn <= 5, 'Medium', 'High'))
    GROUP BY ALL
), outcomes AS (
    SELECT *, (
        SELECT ifnull(sum(transaction_summ), 0) FROM owned_receipts AS receipt
        WHERE receipt.customer_id = offers.customer_id
            AND transaction_datetime > sent_at AND transaction_datetime <= sent_at + INTERVAL 30 DAY
    ) AS spend
    FROM offers LEFT JOIN numbered USING (customer_id, cutoff)
)
SELECT
    campaign_id, customer_segment,
    count(*) FILTER (NOT held_back) AS sent_offers,
    count(*) FILTER (held_back) AS control_offers,
    avg(spend) FILTER (NOT held_back) AS sent_spend,
    avg(spend) FILTER (held_back) AS control_spend,
    sent_spend - control_spend AS effect,
    sqrt(
        var_samp(spend) FILTER (NOT held_back) / sent_offers
        + var_samp(spend) FILTER (held_back) / control_offers
    ) AS standard_error
FROM outcomes
GROUP BY GROUPING SETS ((campaign_id, customer_segment), (customer_segment))
