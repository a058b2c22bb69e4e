WITH {cells_base}
SELECT * FROM cur
