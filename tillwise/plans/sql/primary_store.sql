-- uses: store_share store_visits
SELECT customer_id, transaction_store_id AS customer_primary_store
FROM store_share
LEFT JOIN store_visits USING (customer_id, transaction_store_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY has_last_three DESC, transaction_share DESC, transaction_datetime DESC NULLS FIRST,
        transaction_store_id DESC
)
