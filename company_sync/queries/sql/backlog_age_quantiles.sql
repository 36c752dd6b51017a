-- The age that a given share of each book's pending headers doesn't exceed.
SELECT talonario, pct, len(ages) AS n_headers, ages[(pct * len(ages) + 99) // 100]::INT AS age_days
FROM (
  SELECT h.talonario, unnest([50, 90, 99]) AS pct, list_sort(list(DATE '2024-06-01' - h.fecha_mov::DATE)) AS ages
  FROM b_doc_header h SEMI JOIN pending_documents p USING (tcomp_in_s, ncomp_in_s)
  WHERE h.talonario IS NOT NULL AND h.fecha_mov IS NOT NULL
  GROUP BY h.talonario
)
