-- Per aggregate, the sorted distinct values of each fully constrained dimension.
WITH {catalog_status}, {envelopes}
SELECT * FROM env
