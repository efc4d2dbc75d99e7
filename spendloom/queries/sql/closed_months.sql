SELECT month::DATE AS month
FROM range(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(month)
