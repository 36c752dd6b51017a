-- The destination's headers after one complete run, with their numbers of lines.
SELECT h.*, count(l.ncomp_in_s) AS n_lines
FROM (
  SELECT tcomp_in_s, ncomp_in_s, id_sta14, talonario, n_comp, t_comp, false AS imported FROM a_doc_header
  UNION ALL
  SELECT tcomp_in_s, ncomp_in_s, id_sta14, talonario, n_comp, t_comp, true FROM header_transfer
) h
LEFT JOIN lines_after_import l USING (tcomp_in_s, ncomp_in_s)
GROUP BY ALL
