-- uses: reward_candidates
WITH grid AS (
    SELECT churn_limit, unnest([10, 20, 30, 50])::BIGINT AS margin_share
    FROM (SELECT unnest([1, 2, 3, 5])::BIGINT AS churn_limit)
), rewards AS (
    SELECT DISTINCT ON (churn_limit, margin_share, customer_id) *
    FROM grid
    JOIN reward_candidates
        ON group_churn_rate <= churn_limit
        AND average_margin * margin_share >= average_margin * offer_discount_depth
    ORDER BY churn_limit, margin_share, customer_id, group_rank
), bases AS (
    SELECT customer_id, group_id, sum(group_summ)::DOUBLE AS base
    FROM (SELECT *, (SELECT max(analysis_formation) FROM analysis_date) AS a FROM unpriced_history)
    WHERE transaction_datetime > a - INTERVAL 90 DAY AND transaction_datetime <= a
    GROUP BY ALL
)
SELECT
    churn_limit, margin_share,
    count(customer_id) AS offers,
    avg(offer_discount_depth) AS mean_depth,
    ifnull(sum(base), 0) AS base_summ,
    ifnull(sum(base * offer_discount_depth / 100), 0) AS discount_cost
FROM grid
LEFT JOIN rewards USING (churn_limit, margin_share)
LEFT JOIN bases USING (customer_id, group_id)
GROUP BY ALL
