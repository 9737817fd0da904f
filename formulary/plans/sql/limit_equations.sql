-- The 100 catalog lines with the smallest seq.
SELECT * FROM equation_catalog ORDER BY seq LIMIT 100
