-- Each missing master record with the documents it blocks.
SELECT item_type, item, count(*) AS n_documents, count(*) FILTER (n_blockers = 1) AS n_sole,
  min(fecha_mov) AS oldest_fecha_mov
FROM (SELECT *, count(*) OVER (PARTITION BY talonario, n_comp, t_comp) AS n_blockers FROM document_blockers)
JOIN (SELECT talonario, n_comp, t_comp, min(fecha_mov) AS fecha_mov FROM pending_headers GROUP BY ALL)
  USING (talonario, n_comp, t_comp)
GROUP BY ALL
