-- uses: reward_group unpriced_history
SELECT
    transaction_id, customer_id, group_id,
    transaction_summ::DECIMAL(38, 13) * purchases >= 1.15 * listed AS target_met,
    ifnull(history.group_summ, 0)::DOUBLE AS group_summ,
    if(target_met AND history.group_summ > 0, history.group_summ * offer_discount_depth / 100, 0)
        AS discount_due
FROM owned_receipts AS receipt
NATURAL JOIN reward_group
NATURAL JOIN sku_groups
NATURAL JOIN (
    SELECT customer_id, count(group_summ) AS purchases, sum(group_summ) AS listed
    FROM unpriced_history
    GROUP BY customer_id
)
LEFT JOIN unpriced_history AS history USING (customer_id, transaction_id, group_id)
WHERE receipt.transaction_datetime > (SELECT max(analysis_formation) FROM analysis_date)
