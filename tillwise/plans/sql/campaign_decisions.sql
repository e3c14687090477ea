-- uses: cross_sell_best_sku ranked_groups reward_group
-- What launch_campaign returns, except for the control group, which is drawn by lot.
WITH candidates AS (
    SELECT customer_id, 'check' AS offer_kind, group_id, offer_discount_depth
    FROM reward_group SEMI JOIN sku_groups USING (group_id)
    UNION ALL
    SELECT customer_id, 'cross_sell', group_id, offer_discount_depth FROM cross_sell_best_sku
), best AS (
    SELECT candidates.*, CASE
        WHEN customer_id IN (
            SELECT customer_id FROM offer_log
            WHERE sent_at + INTERVAL 30 DAY > (SELECT max(analysis_formation) FROM analysis_date)
        ) THEN 'open_offer'
        WHEN concat(customer_primary_email, customer_primary_phone) = '' THEN 'no_contact'
        ELSE 'logged'
    END AS status
    FROM candidates JOIN ranked_groups USING (customer_id, group_id) JOIN customers USING (customer_id)
    WHERE offer_discount_depth > 0
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_rank, offer_kind) = 1
)
SELECT *, if(
    status = 'logged',
    (SELECT greatest(max(offer_id), 0) FROM offer_log)
        + row_number() OVER (PARTITION BY status ORDER BY customer_id),
    NULL
) AS offer_id
FROM best
