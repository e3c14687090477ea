-- uses: visit_frequency_rank
SELECT
    *,
    CASE
        WHEN customer_frequency IS NULL THEN NULL
        WHEN 100 * frequency_rank <= 10 * count(*) OVER () THEN 'Often'
        WHEN 100 * frequency_rank <= 35 * count(*) OVER () THEN 'Occasionally'
        ELSE 'Rarely'
    END AS customer_frequency_segment
FROM visit_frequency_rank
