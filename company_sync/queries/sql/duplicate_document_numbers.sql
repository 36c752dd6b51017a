-- The numbers on several headers of one company.
SELECT empresa, t_comp, n_comp, count(*) AS n_headers, count(DISTINCT talonario) AS n_books,
  count(DISTINCT cod_pro_cl) AS n_parties, count(talonario) > count(DISTINCT talonario) AS same_book
FROM all_doc_header
WHERE t_comp IS NOT NULL AND n_comp IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
