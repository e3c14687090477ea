-- uses: assign_ids conform_defaults load_with_quarantine validate_contacts
WITH loaded AS (
    FROM typed_records SEMI JOIN (FROM load_with_quarantine WHERE verdict = 'loaded') USING (record_id)
), known AS (
    SELECT target_table, ids[1] AS id FROM loaded
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'skus', sku_id FROM skus
    UNION ALL SELECT 'receipts', transaction_id FROM receipts
    UNION ALL SELECT 'receipt_lines', transaction_id FROM receipt_lines
), judged AS (
    SELECT
        record_id, target_table, customer_id, fields[2] AS customer_name,
        if(record_id IN (SELECT record_id FROM validate_contacts), 'bad_contact', 'loaded') AS verdict
    FROM assign_ids JOIN typed_records USING (record_id)
    WHERE assigned
    UNION ALL BY NAME
    SELECT
        *,
        'receipt_lines' AS target_table,
        if(
            transaction_id IN (SELECT id FROM known WHERE known.target_table = 'receipts')
                AND sku_id IN (SELECT id FROM known WHERE known.target_table = 'skus'),
            'loaded',
            'missing_parent'
        ) AS verdict
    FROM conform_defaults
    WHERE defaulted_fields > 0
)
SELECT
    record_id, target_table, verdict,
    if(verdict = 'loaded', customer_id, NULL) AS customer_id,
    if(verdict = 'loaded', customer_name, NULL) AS customer_name,
    if(verdict = 'loaded', transaction_id, NULL) AS transaction_id,
    if(verdict = 'loaded', sku_summ, NULL) AS sku_summ,
    if(verdict = 'loaded', sku_discount, NULL) AS sku_discount,
    (SELECT count(*) FROM known WHERE known.target_table = judged.target_table)
        + count(*) FILTER (verdict = 'loaded') OVER (PARTITION BY target_table) AS table_rows
FROM judged
