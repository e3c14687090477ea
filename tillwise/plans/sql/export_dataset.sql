SELECT
    table_name, row_count,
    ifnull(null_values, 0)::BIGINT AS null_values,
    ifnull(text_chars, 0)::BIGINT AS text_chars,
    ifnull(amount_total, 0)::DECIMAL(38, 13) AS amount_total,
    latest_time
FROM (
    SELECT 'sku_groups', count(*), 0, sum(length(group_name)), NULL, NULL FROM sku_groups
    UNION ALL
    SELECT
        'customers', count(*), sum(4 - list_count(contacts)),
        sum(length(array_to_string(contacts, ''))), NULL, NULL
    FROM (SELECT [*COLUMNS(* EXCLUDE customer_id)] AS contacts FROM customers)
    UNION ALL
    SELECT 'skus', count(*), 0, sum(length(sku_name)), NULL, NULL FROM skus
    UNION ALL
    SELECT 'cards', count(*), 0, 0, NULL, NULL FROM cards
    UNION ALL
    SELECT 'store_prices', count(*), 0, 0, sum(sku_purchase_price) + sum(sku_retail_price), NULL
    FROM store_prices
    UNION ALL
    SELECT 'analysis_date', count(*), 0, 0, NULL, max(analysis_formation) FROM analysis_date
    UNION ALL
    SELECT
        'receipts', count(*), count(*) - count(transaction_datetime), 0, sum(transaction_summ),
        max(transaction_datetime)
    FROM receipts
    UNION ALL
    SELECT
        'receipt_lines', count(*), 0, 0,
        sum(sku_amount) + sum(sku_summ) + sum(sku_summ_paid) + sum(sku_discount), NULL
    FROM receipt_lines
) AS totals (table_name, row_count, null_values, text_chars, amount_total, latest_time)
