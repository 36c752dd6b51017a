-- Each pending document as valid, newly rejected or already reported.
SELECT talonario, n_comp, t_comp,
  CASE WHEN n_errors IS NULL THEN 'valid' WHEN tiene_errores = 'Si' THEN 'rejected_known' ELSE 'rejected_new' END
    AS verdict,
  coalesce(n_errors, 0) AS n_errors, n_headers, coalesce(n_lines, 0) AS n_lines
FROM (SELECT DISTINCT talonario, n_comp, t_comp, tiene_errores FROM pending_documents)
JOIN (SELECT talonario, n_comp, t_comp, count(*) AS n_headers FROM pending_headers GROUP BY ALL)
  USING (talonario, n_comp, t_comp)
LEFT JOIN (SELECT talonario, n_comp, t_comp, count(*) AS n_errors FROM document_errors GROUP BY ALL)
  USING (talonario, n_comp, t_comp)
LEFT JOIN (SELECT talonario, n_comp, t_comp, count(*) AS n_lines FROM pending_lines GROUP BY ALL)
  USING (talonario, n_comp, t_comp)
