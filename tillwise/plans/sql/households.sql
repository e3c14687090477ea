-- uses: owned_receipts
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, translate(
        customer_primary_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS contact
    FROM customers
    UNION ALL
    SELECT customer_id, 'phone', customer_primary_phone FROM customers
), personal AS (
    FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
), links AS (
    SELECT own.customer_id AS member, other.customer_id AS linked
    FROM personal AS own
    JOIN personal AS other USING (kind, contact)
), reached AS (
    SELECT customer_id, customer_id AS member FROM customers
    UNION
    SELECT customer_id, linked FROM reached JOIN links USING (member)
)
SELECT
    reached.customer_id,
    min(member) AS household_id,
    count(DISTINCT member) AS household_size,
    avg(transaction_summ) AS household_average_check
FROM reached
LEFT JOIN owned_receipts ON owned_receipts.customer_id = member
GROUP BY reached.customer_id
