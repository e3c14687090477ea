-- uses: costed_history
SELECT
    customer_id, transaction_id, transaction_datetime, group_id,
    group_cost::DOUBLE AS group_cost,
    group_summ::DOUBLE AS group_summ,
    summ_paid::DOUBLE AS summ_paid
FROM costed_history
