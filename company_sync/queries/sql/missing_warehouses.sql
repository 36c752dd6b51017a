-- The warehouses of each pending document that the destination doesn't know.
SELECT DISTINCT talonario, n_comp, t_comp, cod_deposi
FROM pending_lines l ANTI JOIN a_warehouse w ON w.cod_sucurs = l.cod_deposi
