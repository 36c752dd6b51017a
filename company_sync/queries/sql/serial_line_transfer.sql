-- The inserted serial movements.
SELECT m.* FROM usable_serial_lines m ANTI JOIN a_serial_line a USING (tcomp_in_s, ncomp_in_s, n_serie, n_rengl_s)
