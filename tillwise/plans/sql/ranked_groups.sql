-- uses: group_metrics
SELECT *, row_number() OVER by_affinity AS group_rank
FROM group_metrics
NATURAL JOIN (
    SELECT customer_id, group_id, avg(summ_paid - group_summ) AS average_margin
    FROM unpriced_history
    GROUP BY ALL
)
WINDOW by_affinity AS (
    PARTITION BY customer_id ORDER BY group_affinity_index DESC NULLS LAST, group_id
)
