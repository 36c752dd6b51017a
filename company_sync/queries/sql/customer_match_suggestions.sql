-- Every unmatched source name against every destination name of a similar length.
WITH folded AS (
  SELECT DISTINCT empresa, razon_soci, lower(regexp_replace(strip_accents(razon_soci), '[^A-Za-z0-9]', '', 'g')) AS form
  FROM all_customer
  WHERE form <> ''
)
SELECT b.razon_soci AS b_name, a.razon_soci AS a_name, levenshtein(b.form, a.form)::INT AS distance
FROM (SELECT * FROM folded ANTI JOIN a_customer USING (razon_soci) WHERE empresa = 'B') b
JOIN folded a ON a.empresa = 'A' AND length(a.form) BETWEEN length(b.form) - 2 AND length(b.form) + 2
WHERE distance <= 2
