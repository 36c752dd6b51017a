-- The ledger after the run.
SELECT talonario, n_comp, t_comp, fecha, false AS is_new FROM a_error_ledger
UNION ALL
SELECT talonario, n_comp, t_comp, TIMESTAMP '2024-06-01 14:05:00', true
FROM document_verdict
WHERE verdict = 'rejected_new'
