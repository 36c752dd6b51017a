-- Each source order's root, found by walking down from the orders without a parent.
WITH RECURSIVE known AS (
  SELECT DISTINCT talon_ped, nro_pedido FROM b_order_header WHERE talon_ped IS NOT NULL AND nro_pedido IS NOT NULL
), parents AS (
  SELECT o.talon_ped, o.nro_pedido, o.tal_pe_ori, o.nro_pe_ori,
    NOT EXISTS (SELECT 1 FROM a_order_header a WHERE a.talon_ped = o.tal_pe_ori AND a.nro_pedido = o.nro_pe_ori)
      AS lacked
  FROM b_order_header o JOIN known p ON p.talon_ped = o.tal_pe_ori AND p.nro_pedido = o.nro_pe_ori
  QUALIFY row_number() OVER (PARTITION BY o.talon_ped, o.nro_pedido ORDER BY o.tal_pe_ori, o.nro_pe_ori) = 1
), rooted AS (
  SELECT talon_ped, nro_pedido, talon_ped AS root_talon_ped, nro_pedido AS root_nro_pedido,
    0::BIGINT AS depth, 0::BIGINT AS n_missing_in_a
  FROM known ANTI JOIN parents USING (talon_ped, nro_pedido)
  UNION ALL
  SELECT c.talon_ped, c.nro_pedido, r.root_talon_ped, r.root_nro_pedido, r.depth + 1, r.n_missing_in_a + c.lacked::INT
  FROM rooted r JOIN parents c ON c.tal_pe_ori = r.talon_ped AND c.nro_pe_ori = r.nro_pedido
)
SELECT *, depth IS NULL AS in_loop FROM known LEFT JOIN rooted USING (talon_ped, nro_pedido)
