-- uses: costed_history
SELECT
    customer_id, group_id,
    ifnull(sum(margin) FILTER (place <= 99 AND transaction_datetime IS NOT NULL), 0)::DOUBLE
        AS group_margin
FROM (
    SELECT *, row_number() OVER (
        ORDER BY transaction_datetime DESC NULLS LAST, transaction_id DESC, group_id NULLS LAST
    ) AS place
    FROM costed_history
)
WHERE group_id IS NOT NULL
GROUP BY ALL
