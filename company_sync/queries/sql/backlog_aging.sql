-- The rejected documents by first error and age.
SELECT error_code,
  CASE WHEN age IS NULL THEN 'unknown' WHEN age < 8 THEN '0-7' WHEN age < 31 THEN '8-30' WHEN age < 91 THEN '31-90'
    ELSE '91+' END AS age_band,
  count(*) AS n_documents, sum(importe) AS importe
FROM (
  SELECT talonario, n_comp, t_comp, DATE '2024-06-01' - min(fecha_mov)::DATE AS age,
    coalesce(sum(importe_to), 0) AS importe
  FROM pending_headers
  GROUP BY ALL
)
JOIN document_errors USING (talonario, n_comp, t_comp)
WHERE error_no = 1
GROUP BY ALL
