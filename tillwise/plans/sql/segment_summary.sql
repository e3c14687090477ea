-- uses: customer_profile costed_history check_offer_period
SELECT
    customer_segment,
    count(*) AS customer_count,
    ifnull(sum(visits), 0)::BIGINT AS receipt_count,
    ifnull(sum(takings), 0)::DOUBLE AS receipts_summ,
    ifnull(sum(paid), 0)::DOUBLE AS summ_paid,
    ifnull(sum(earned), 0)::DOUBLE AS margin,
    count(group_name) AS offer_count,
    avg(customer_churn_rate) AS mean_churn_rate
FROM customer_profile
LEFT JOIN check_offer_period USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS visits, sum(transaction_summ) AS takings
    FROM owned_receipts
    GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(summ_paid) AS paid, sum(margin) AS earned
    FROM costed_history
    GROUP BY ALL
) USING (customer_id)
GROUP BY customer_segment
