-- The linked notes whose number the destination has only in other books.
SELECT h.tcomp_in_s, h.ncomp_in_s, h.talonario, h.n_comp, h.t_comp,
  min(a.talonario) AS blocking_talonario, count(*) AS n_blocking
FROM linked_notes h JOIN a_doc_header a USING (n_comp, t_comp)
WHERE h.talonario IS NOT NULL AND a.talonario IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(a.talonario = h.talonario)
