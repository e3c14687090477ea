-- uses: typed_records
SELECT
    record_id,
    ifnull(
        ids[1],
        greatest(0, (SELECT max(customer_id) FROM customers), max(ids[1]) OVER ())
            + count(*) FILTER (ids[1] IS NULL) OVER (ORDER BY record_id)
    ) AS customer_id,
    ids[1] IS NULL AS assigned
FROM typed_records
WHERE target_table = 'customers' AND len(fields) = 5 AND (fields[1] IS NULL OR ids[1] IS NOT NULL)
