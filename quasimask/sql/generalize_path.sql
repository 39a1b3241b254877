-- Path hierarchy levels 0-3.
SELECT case_id, location, CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END AS location_l0, CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END AS location_l1, CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END AS location_l2, '*' AS location_l3 FROM case_records
