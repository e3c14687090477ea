-- Lines with their discount in percent, rounded up to a multiple of 5 in integer arithmetic.
-- uses: owned_lines
SELECT
    *,
    abs(sku_discount::DECIMAL(38, 13) * 10000000000000)::HUGEINT AS discount_units,
    abs(sku_summ::DECIMAL(38, 13) * 10000000000000)::HUGEINT AS summ_units,
    5 * ((20 * discount_units + summ_units - 1) // nullif(summ_units, 0)) AS depth
FROM owned_lines
WHERE group_id IS NOT NULL AND sku_summ <> 0 AND sign(sku_discount) * sign(sku_summ) >= 0
