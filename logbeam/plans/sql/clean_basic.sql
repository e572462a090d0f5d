SELECT * FROM basic_rows
