-- One row per position_id (copies are equal in every column).
SELECT DISTINCT * FROM positions
