-- k=4, l=3 in one phase, all five rounds, row by row.
WITH base AS (SELECT * REPLACE (coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color) FROM case_records),
kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM base),
kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM kl0s),
kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl0),
kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM kl1s),
kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl1),
kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM kl2s),
kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl2),
kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM kl3s),
kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl3),
kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM kl4s),
fin AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM kl4)
SELECT case_id, name, national_id, location, birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, class_size::BIGINT AS class_size, distinct_sensitive::BIGINT AS distinct_sensitive FROM fin
