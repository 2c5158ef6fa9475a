SELECT * FROM (VALUES
    ('train', DATE '2024-09-01', DATE '2025-08-01'),
    ('validation', DATE '2025-09-01', DATE '2026-02-01'),
    ('test', DATE '2026-03-01', DATE '2026-06-01')
) AS splits(split, start_date, end_date)
