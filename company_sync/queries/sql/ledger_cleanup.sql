-- What became of each document number in the ledger.
SELECT n_comp, t_comp,
  CASE
    WHEN EXISTS (
      SELECT 1 FROM a_doc_header a WHERE a.n_comp = e.n_comp AND a.t_comp = e.t_comp AND a.talonario IS NOT NULL
    ) THEN 'arrived'
    WHEN EXISTS (
      SELECT 1 FROM document_verdict v WHERE v.n_comp = e.n_comp AND v.t_comp = e.t_comp AND v.verdict = 'valid'
    ) THEN 'ready'
    WHEN EXISTS (SELECT 1 FROM document_verdict v WHERE v.n_comp = e.n_comp AND v.t_comp = e.t_comp) THEN 'rejected'
    ELSE 'unknown'
  END AS status,
  n_entries, first_fecha, last_fecha
FROM (
  SELECT n_comp, t_comp, count(*) AS n_entries, min(fecha) AS first_fecha, max(fecha) AS last_fecha
  FROM a_error_ledger
  GROUP BY ALL
) e
