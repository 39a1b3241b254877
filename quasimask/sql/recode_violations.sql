-- One recoding round at level 1 for k=4.
WITH f AS (SELECT * REPLACE (coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date) FROM case_records), s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM f) SELECT case_id, name, national_id, CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM s
