-- How each note that both companies hold differs between them.
WITH shared AS (
  SELECT talonario, n_comp, t_comp,
    coalesce(sum(importe_to) FILTER (empresa = 'B'), 0) - coalesce(sum(importe_to) FILTER (empresa = 'A'), 0)
      AS importe_diff,
    (count(fecha_anu) FILTER (empresa = 'B') > 0) <> (count(fecha_anu) FILTER (empresa = 'A') > 0) AS void_differs
  FROM all_doc_header
  WHERE t_comp = 'REM' AND talonario IS NOT NULL AND n_comp IS NOT NULL
  GROUP BY ALL
  HAVING bool_or(empresa = 'A') AND bool_or(empresa = 'B')
), contents AS (
  SELECT h.talonario, h.n_comp, h.t_comp,
    count(*) FILTER (empresa = 'B') AS in_b, count(*) FILTER (empresa = 'A') AS in_a
  FROM all_doc_header h JOIN all_doc_line l USING (empresa, tcomp_in_s, ncomp_in_s)
  GROUP BY h.talonario, h.n_comp, h.t_comp, l.n_rengl_s, l.cod_articu, l.cod_deposi, l.tipo_mov, l.cantidad, l.precio
)
SELECT talonario, n_comp, t_comp,
  coalesce(sum(in_b - least(in_a, in_b)), 0)::BIGINT AS lines_only_b,
  coalesce(sum(in_a - least(in_a, in_b)), 0)::BIGINT AS lines_only_a,
  importe_diff, void_differs,
  lines_only_b = 0 AND lines_only_a = 0 AND importe_diff = 0 AND NOT void_differs AS in_step
FROM shared LEFT JOIN contents USING (talonario, n_comp, t_comp)
GROUP BY talonario, n_comp, t_comp, importe_diff, void_differs
