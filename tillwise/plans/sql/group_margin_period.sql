-- uses: costed_history
SELECT customer_id, group_id, ifnull(sum(margin) FILTER (
    epoch((SELECT max(analysis_formation) FROM analysis_date) - transaction_datetime)
        BETWEEN 0 AND 365 * 86400
), 0)::DOUBLE AS group_margin
FROM costed_history
WHERE group_id IS NOT NULL
GROUP BY customer_id, group_id
