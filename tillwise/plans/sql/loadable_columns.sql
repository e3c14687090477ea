-- The columns of the loadable tables in file order, with the kind of value that each holds.
SELECT
    target_table, place, width, column_name,
    CASE
        WHEN ends_with(column_name, '_id') THEN 'id'
        WHEN regexp_matches(column_name, '(name|email|phone)$') THEN 'text'
        WHEN column_name IN ('transaction_datetime', 'analysis_formation') THEN 'time'
        ELSE 'amount'
    END AS kind,
    column_name = 'transaction_datetime' OR (target_table = 'customers' AND place > 1) AS optional
FROM (
    SELECT
        target_table,
        unnest(names) AS column_name,
        generate_subscripts(names, 1) AS place,
        len(names) AS width
    FROM (
        VALUES
            ('sku_groups', ['group_id', 'group_name']),
            ('customers', ['customer_id', 'customer_name', 'customer_surname',
                'customer_primary_email', 'customer_primary_phone']),
            ('skus', ['sku_id', 'sku_name', 'group_id']),
            ('cards', ['customer_card_id', 'customer_id']),
            ('store_prices', ['transaction_store_id', 'sku_id', 'sku_purchase_price',
                'sku_retail_price']),
            ('analysis_date', ['analysis_formation']),
            ('receipts', ['transaction_id', 'customer_card_id', 'transaction_summ',
                'transaction_datetime', 'transaction_store_id']),
            ('receipt_lines', ['transaction_id', 'sku_id', 'sku_amount', 'sku_summ',
                'sku_summ_paid', 'sku_discount'])
    ) AS layouts (target_table, names)
)
