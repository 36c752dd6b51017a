-- The pending exits at least three deviations from their article's usual quantity, on a logarithmic scale.
SELECT l.id_sta20, l.n_comp, l.cod_articu, l.cantidad, exp(f.mean) AS usual_quantity,
  (ln(if(l.cantidad > 0, l.cantidad, NULL)) - f.mean) / f.deviation AS z
FROM pending_lines l
JOIN (
  SELECT cod_articu, avg(ln(cantidad)) AS mean, stddev_samp(ln(cantidad)) AS deviation
  FROM a_doc_line
  WHERE cantidad > 0 AND tipo_mov IS DISTINCT FROM 'E'
  GROUP BY ALL
  HAVING count(*) >= 10 AND count(DISTINCT cantidad) >= 2
) f USING (cod_articu)
WHERE l.tipo_mov IS DISTINCT FROM 'E' AND abs(z) >= 3
