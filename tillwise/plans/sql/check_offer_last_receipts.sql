-- uses: last_ten_receipts reward_group
SELECT
    customer_id,
    count(*) AS receipts_used,
    1.15 * avg(transaction_summ) AS required_check_measure,
    group_name,
    offer_discount_depth
FROM last_ten_receipts NATURAL JOIN reward_group NATURAL JOIN sku_groups
GROUP BY ALL
