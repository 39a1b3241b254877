-- k=4 by local recoding of current values, all five rounds, row by row.
WITH base AS (SELECT * REPLACE (coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date) FROM case_records),
k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM base),
k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM k0s),
k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k0),
k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM k1s),
k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k1),
k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM k2s),
k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k2),
k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 THEN '*' ELSE birth_date END AS birth_date FROM k3s),
k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k3),
k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 THEN '*' ELSE birth_date END AS birth_date FROM k4s),
fin AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size FROM k4)
SELECT case_id, name, national_id, location, birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, class_size::BIGINT AS class_size FROM fin
