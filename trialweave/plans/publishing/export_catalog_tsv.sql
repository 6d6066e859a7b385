SELECT row_ord, nullif(COLUMNS(* EXCLUDE (row_ord)), '') AS '\0' FROM compounds
