-- The lines of the pending documents.
SELECT h.talonario, h.n_comp, h.t_comp, l.*
FROM pending_headers h JOIN b_doc_line l USING (tcomp_in_s, ncomp_in_s)
