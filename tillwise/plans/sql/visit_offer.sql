-- uses: visit_spans reward_group
SELECT
    customer_id,
    round(receipt_count * 30 * 86400 / active_seconds)::BIGINT AS usual_visits,
    usual_visits + 1 AS required_visits,
    group_name,
    offer_discount_depth
FROM visit_spans NATURAL JOIN reward_group NATURAL JOIN sku_groups
WHERE active_seconds >= 30 * 86400
