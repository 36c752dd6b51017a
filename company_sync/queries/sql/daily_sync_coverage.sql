-- The linked notes per date, as arrived, ready or stuck.
SELECT h.fecha_mov::DATE AS delivery_date, count(*) AS n_headers, count(*) - count(p.ncomp_in_s) AS n_arrived,
  count(k.ncomp_in_s) AS n_ready, count(p.ncomp_in_s) - count(k.ncomp_in_s) AS n_stuck
FROM linked_notes h
LEFT JOIN pending_documents p ON p.tcomp_in_s = h.tcomp_in_s AND p.ncomp_in_s = h.ncomp_in_s
LEFT JOIN document_key_map k ON k.tcomp_in_s = h.tcomp_in_s AND k.source_ncomp_in_s = h.ncomp_in_s
GROUP BY ALL
