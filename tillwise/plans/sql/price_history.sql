-- uses: valid_price_changes
SELECT
    transaction_store_id, sku_id, valid_from,
    lead(valid_from) OVER (
        PARTITION BY transaction_store_id, sku_id ORDER BY valid_from NULLS FIRST
    ) AS valid_to,
    sku_purchase_price, sku_retail_price
FROM (
    SELECT *, [sku_purchase_price, sku_retail_price] AS prices
    FROM (FROM store_prices UNION ALL BY NAME FROM valid_price_changes)
    QUALIFY prices IS DISTINCT FROM lag(prices) OVER (
        PARTITION BY transaction_store_id, sku_id ORDER BY valid_from NULLS FIRST
    )
)
