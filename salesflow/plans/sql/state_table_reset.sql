SELECT * FROM wide_cells WHERE tbl <> 'state'
