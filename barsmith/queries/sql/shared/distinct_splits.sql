-- Every split once.
SELECT DISTINCT * FROM splits
