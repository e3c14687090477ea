SELECT
    period_text,
    greatest(first_day, (SELECT min(transaction_datetime)::DATE FROM receipts)) AS start_date,
    least(last_day, (SELECT max(transaction_datetime)::DATE FROM receipts)) AS end_date
FROM (
    VALUES
        ('01.01.2023 30.06.2025', DATE '2023-01-01', DATE '2025-06-30'),
        ('01.02.2025 31.12.2030', DATE '2025-02-01', DATE '2030-12-31'),
        (NULL, NULL, NULL)
) AS periods (period_text, first_day, last_day)
