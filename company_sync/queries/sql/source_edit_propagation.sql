-- The linked notes that differ from their only copy, and that copy once their edits are carried over.
WITH edited AS (
  SELECT talonario, n_comp, t_comp, any_value(b) AS b, any_value(a) AS a
  FROM company_reconciliation
  JOIN b_doc_header b USING (talonario, n_comp, t_comp)
  JOIN a_doc_header a USING (talonario, n_comp, t_comp)
  WHERE NOT in_step
  GROUP BY ALL
  HAVING count(*) = 1
),
line_sums AS (
  SELECT empresa, tcomp_in_s, ncomp_in_s, count(*) AS n, sum(if(tipo_mov = 'E', cantidad, -cantidad)) AS quantity,
    bool_and(coalesce(
      cod_articu IN (SELECT cod_articu FROM a_article) AND cod_deposi IN (SELECT cod_sucurs FROM a_warehouse), false
    )) AS known
  FROM all_doc_line
  GROUP BY empresa, tcomp_in_s, ncomp_in_s
)
SELECT talonario, n_comp, t_comp, coalesce(y.known, true) AS applied, a.tcomp_in_s, a.ncomp_in_s,
  if(applied, b.importe_to, a.importe_to) AS importe_to, if(applied, b.fecha_anu, a.fecha_anu) AS fecha_anu,
  coalesce(if(applied, y.n, x.n), 0) AS n_lines,
  if(applied, coalesce(y.quantity, 0) - coalesce(x.quantity, 0), 0) AS stock_delta
FROM edited
LEFT JOIN line_sums x ON x.empresa = 'A' AND x.tcomp_in_s = a.tcomp_in_s AND x.ncomp_in_s = a.ncomp_in_s
LEFT JOIN line_sums y ON y.empresa = 'B' AND y.tcomp_in_s = b.tcomp_in_s AND y.ncomp_in_s = b.ncomp_in_s
SEMI JOIN b_delivery_link l ON l.talon_ped = 105 AND l.tcomp_in_s = b.tcomp_in_s AND l.ncomp_in_s = b.ncomp_in_s
