-- The source's delivery notes that deliver an order of the synchronised book.
SELECT h.*
FROM b_doc_header h
WHERE h.t_comp = 'REM'
  AND EXISTS (
    SELECT 1 FROM b_delivery_link l
    WHERE l.tcomp_in_s = h.tcomp_in_s AND l.ncomp_in_s = h.ncomp_in_s AND l.talon_ped = 105
  )
