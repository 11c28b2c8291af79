-- The specimen table, every row and value unchanged.
SELECT * FROM specimens
