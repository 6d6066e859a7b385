SELECT row_ord, raw_id, title, hex(title) AS title_hex
FROM trials
WHERE contains(raw_id, 'N14') OR contains(raw_id, '-14') OR contains(raw_id, '(withdrawn)')
