-- The linked notes whose number the destination has in no book.
SELECT h.tcomp_in_s, h.ncomp_in_s, h.talonario, h.n_comp, h.t_comp,
  CASE WHEN EXISTS (SELECT 1 FROM a_error_ledger e WHERE e.n_comp = h.n_comp AND e.t_comp = h.t_comp)
    THEN 'Si' ELSE 'No' END AS tiene_errores
FROM linked_notes h
WHERE NOT EXISTS (
  SELECT 1 FROM a_doc_header a WHERE a.n_comp = h.n_comp AND a.t_comp = h.t_comp AND a.talonario IS NOT NULL
)
