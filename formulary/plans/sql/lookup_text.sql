-- Mapping lookup per latest aggregate, codes in order of first appearance.
WITH {catalog_status}
SELECT aggregate_name,
       'SELECT * FROM box_mapping WHERE box_code IN ('
       || array_to_string(list_transform(list_filter(box_codes, lambda x, i: list_position(box_codes, x) = i),
                                         lambda c: '''' || replace(c, '''', '''''') || ''''), ', ')
       || ')' AS lookup_sql
FROM status WHERE len(box_codes) > 0
