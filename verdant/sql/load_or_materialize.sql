-- The saved specimen table: every row and value of specimens.
SELECT * FROM specimens
