-- The articles of each pending document that the destination doesn't know.
SELECT DISTINCT talonario, n_comp, t_comp, cod_articu FROM pending_lines ANTI JOIN a_article USING (cod_articu)
