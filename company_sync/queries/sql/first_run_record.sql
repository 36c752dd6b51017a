-- The record of a first run: its parameters, but for the source's folder, and its changes per dataset.
SELECT 1 AS run_no, TIMESTAMP '2024-06-01 14:05:00' AS run_time, '105' AS order_books, 'REM' AS document_type,
  'stock@example.invalid;ventas@example.invalid' AS recipients, dataset, rows_inserted, rows_updated
FROM sync_run
