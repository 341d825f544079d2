SELECT * FROM database_sizes
