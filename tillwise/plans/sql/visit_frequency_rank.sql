-- uses: visit_frequency
SELECT *, rank() OVER (ORDER BY customer_frequency NULLS LAST) AS frequency_rank
FROM visit_frequency
