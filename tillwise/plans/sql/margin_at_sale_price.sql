-- uses: owned_lines valid_price_changes
SELECT
    customer_id, group_id,
    count(*) AS line_count,
    count(change_id) AS revised_lines,
    count(*) - count(cost) AS unpriced_lines,
    ifnull(sum(cost), 0)::DOUBLE AS group_cost,
    ifnull(sum(sku_summ_paid - cost), 0)::DOUBLE AS group_margin
FROM (
    SELECT
        line.*,
        change_id,
        ifnull(revised.sku_purchase_price, listed.sku_purchase_price)::DECIMAL(19, 13) * sku_amount
            AS cost
    FROM owned_lines AS line
    LEFT JOIN store_prices AS listed USING (transaction_store_id, sku_id)
    ASOF LEFT JOIN valid_price_changes AS revised
        ON revised.transaction_store_id = line.transaction_store_id
        AND revised.sku_id = line.sku_id
        AND transaction_datetime >= valid_from
)
WHERE group_id IS NOT NULL AND transaction_datetime IS NOT NULL
GROUP BY ALL
