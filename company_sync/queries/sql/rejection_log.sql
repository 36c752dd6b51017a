-- The log line of each new rejection.
SELECT talonario, n_comp, t_comp, '01/06/2024 14:05:00.000 - Hay errores en el remito ' || n_comp AS line
FROM document_verdict
WHERE verdict = 'rejected_new'
