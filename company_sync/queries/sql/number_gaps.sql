-- The runs of unused internal numbers between used ones.
SELECT empresa, tcomp_in_s, used + 1 AS first_missing,
  lead(used) OVER (PARTITION BY empresa, tcomp_in_s ORDER BY used) - 1 AS last_missing,
  last_missing - used AS n_missing
FROM (
  SELECT DISTINCT empresa, tcomp_in_s, TRY_CAST(ncomp_in_s AS BIGINT) AS used
  FROM all_doc_header
  WHERE regexp_full_match(ncomp_in_s, '[0-9]{1,8}')
)
QUALIFY n_missing > 0
