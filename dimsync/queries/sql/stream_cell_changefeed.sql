SELECT * FROM cell_changes
