-- The lines whose lot or serial movements don't add up to them.
SELECT t.*, l.line_quantity
FROM (
  SELECT empresa, 'lot_line' AS kind, tcomp_in_s, ncomp_in_s, n_rengl_s, coalesce(sum(cantidad), 0) AS traced
  FROM all_lot_line
  GROUP BY ALL
  UNION ALL
  SELECT empresa, 'serial_line', tcomp_in_s, ncomp_in_s, n_rengl_s, count(DISTINCT n_serie)
  FROM all_serial_line
  GROUP BY ALL
) t
LEFT JOIN (
  SELECT empresa, tcomp_in_s, ncomp_in_s, n_rengl_s, coalesce(sum(cantidad), 0) AS line_quantity
  FROM all_doc_line
  GROUP BY ALL
) l USING (empresa, tcomp_in_s, ncomp_in_s, n_rengl_s)
WHERE t.tcomp_in_s IS NOT NULL AND t.ncomp_in_s IS NOT NULL AND t.n_rengl_s IS NOT NULL
  AND (l.line_quantity IS NULL OR l.line_quantity <> t.traced)
