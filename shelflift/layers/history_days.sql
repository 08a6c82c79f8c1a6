-- The days that dense tables cover.
SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-04-25', INTERVAL 1 DAY))::DATE AS date
