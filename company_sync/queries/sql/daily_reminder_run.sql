-- The ledger after the first poll of the day.
SELECT talonario, n_comp, t_comp, TIMESTAMP '2024-06-01 00:03:00' AS fecha, verdict = 'rejected_known' AS is_reminder
FROM document_verdict
WHERE verdict <> 'valid'
