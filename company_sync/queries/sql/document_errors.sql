-- The numbered errors of each pending document.
SELECT talonario, n_comp, t_comp,
  row_number() OVER (PARTITION BY talonario, n_comp, t_comp ORDER BY place, cod_client, detail)::INT AS error_no,
  error_code, detail, cod_client
FROM (
  SELECT talonario, n_comp, t_comp, place, error_code, string_agg(item, ', ' ORDER BY item) AS detail,
    NULL::VARCHAR AS cod_client
  FROM missing_items
  GROUP BY talonario, n_comp, t_comp, place, error_code
  UNION ALL
  SELECT talonario, n_comp, t_comp, 5, 'address', cod_direccion_entrega, cod_client FROM missing_addresses
)
