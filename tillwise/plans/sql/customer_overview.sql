-- What files_to_offers returns, when this is run on the tables as they are after its load.
-- uses: customer_profile groups_report check_offer_period
-- uses: cross_sell_primary_store cross_sell_any_store
SELECT
    customer_id, customer_segment, customer_primary_store,
    count(group_id) AS group_count,
    sum(group_margin) AS total_margin,
    required_check_measure, group_name, offer_discount_depth,
    ifnull(offers, 0) AS cross_sell_offers
FROM customer_profile
JOIN groups_report USING (customer_id)
LEFT JOIN check_offer_period USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS offers
    FROM (FROM cross_sell_primary_store UNION ALL FROM cross_sell_any_store)
    GROUP BY customer_id
) USING (customer_id)
GROUP BY ALL
