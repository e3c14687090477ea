-- Ranked pairs that have taken a discount, with the depth that they would be offered.
-- uses: ranked_groups line_depths
SELECT *
FROM ranked_groups
NATURAL JOIN (
    SELECT customer_id, group_id, min(depth)::DOUBLE AS offer_discount_depth
    FROM line_depths
    WHERE depth > 0
    GROUP BY ALL
)
WHERE group_discount_share <= 50
