-- uses: store_visits
SELECT
    customer_id,
    transaction_store_id AS customer_primary_store,
    if(has_last_three, 'last_three', 'most_visits') AS chosen_by,
    visits / sum(visits) OVER (PARTITION BY customer_id) AS visit_share
FROM store_visits
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY has_last_three DESC, visits DESC, latest
)
