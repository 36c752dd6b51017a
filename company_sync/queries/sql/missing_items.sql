-- All that each pending document lacks, apart from addresses.
SELECT talonario, n_comp, t_comp, 1 AS place, 'article' AS error_code, coalesce(cod_articu, '') AS item
FROM missing_articles
UNION
SELECT talonario, n_comp, t_comp, 2, 'warehouse', coalesce(cod_deposi, '') FROM missing_warehouses
UNION
SELECT talonario, n_comp, t_comp, 3, 'customer', coalesce(razon_soci, '') FROM missing_customers
UNION
SELECT talonario, n_comp, t_comp, 4, 'customer_not_in_source', coalesce(cod_pro_cl, '')
FROM pending_headers h ANTI JOIN b_customer b ON b.cod_client = h.cod_pro_cl
