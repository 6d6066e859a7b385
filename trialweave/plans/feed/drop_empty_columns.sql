SELECT column_name, row_number() OVER () - 1 AS col_no, n_filled, n_filled > 0 AS kept
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trials) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
