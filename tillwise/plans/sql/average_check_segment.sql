-- uses: average_check_rank
SELECT
    *,
    CASE
        WHEN 100 * avg_check_rank <= 10 * count(*) OVER () THEN 'High'
        WHEN 100 * avg_check_rank <= 35 * count(*) OVER () THEN 'Medium'
        ELSE 'Low'
    END AS customer_average_check_segment
FROM average_check_rank
