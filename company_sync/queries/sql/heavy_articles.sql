-- The articles on at least 0.3% of the destination's lines.
SELECT cod_articu, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM a_doc_line
WHERE cod_articu IS NOT NULL
GROUP BY cod_articu
QUALIFY approx_lines >= 0.003::DOUBLE * total_lines
