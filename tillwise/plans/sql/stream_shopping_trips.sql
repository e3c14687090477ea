WITH marked AS (
    SELECT *, transaction_datetime > INTERVAL 30 MINUTE + lag(transaction_datetime) OVER (
        PARTITION BY customer_card_id, transaction_store_id ORDER BY transaction_datetime
    ) AS after_pause
    FROM receipts
    WHERE transaction_datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY customer_card_id, transaction_store_id ORDER BY transaction_datetime
    ) AS trip
    FROM marked
)
SELECT
    customer_card_id, transaction_store_id,
    min(transaction_datetime) AS trip_start,
    max(transaction_datetime) AS trip_end,
    count(*) AS receipt_count,
    sum(transaction_summ) AS trip_summ
FROM numbered
GROUP BY customer_card_id, transaction_store_id, trip
