-- uses: typed_records
SELECT
    record_id,
    ids[1] AS transaction_id,
    ids[2] AS sku_id,
    ifnull(amounts[3], 0)::DECIMAL(18, 13) AS sku_amount,
    ifnull(amounts[4], 0)::DECIMAL(18, 13) AS sku_summ,
    ifnull(amounts[5], 0)::DECIMAL(18, 13) AS sku_summ_paid,
    ifnull(amounts[6], 0)::DECIMAL(18, 13) AS sku_discount,
    6 - len(fields) AS defaulted_fields
FROM typed_records
WHERE target_table = 'receipt_lines' AND len(fields) BETWEEN 2 AND 6 AND bad_fields = 0
