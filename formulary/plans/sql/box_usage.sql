-- Latest aggregates and term occurrences per mapped box.
WITH {catalog_status},
occ AS (SELECT aggregate_name, unnest(box_codes) AS box_code FROM status)
SELECT b.box_code,
       (SELECT count(DISTINCT aggregate_name) FROM occ WHERE occ.box_code = b.box_code) AS aggregates,
       (SELECT count(*) FROM occ WHERE occ.box_code = b.box_code) AS occurrences
FROM (SELECT DISTINCT box_code FROM box_mapping) b
