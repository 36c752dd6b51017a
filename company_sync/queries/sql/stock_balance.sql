-- The balance per warehouse of each touched article.
SELECT cod_articu, cod_deposi, sum(if(tipo_mov = 'E', cantidad, -cantidad)) AS saldo, count(*) AS n_movements
FROM lines_after_import SEMI JOIN touched_articles USING (cod_articu)
GROUP BY ALL
