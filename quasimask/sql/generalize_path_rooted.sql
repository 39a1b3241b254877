-- Rooted path levels 1-2.
SELECT case_id, location, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location_l1, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location_l2 FROM case_records
