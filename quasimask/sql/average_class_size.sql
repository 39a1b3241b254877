-- Mean class size of the k=4, l=3 release.
WITH base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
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
kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM k4),
kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM kl0s),
kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl0),
kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM kl1s),
kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl1),
kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM kl2s),
kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl2),
kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM kl3s),
kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM kl3),
kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM kl4s),
rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM kl4),
cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM rel GROUP BY location, birth_date)
SELECT coalesce(sum(class_size), 0)::BIGINT AS rows, count(*)::BIGINT AS classes, coalesce(sum(class_size) / nullif(count(*), 0), 0.0)::DOUBLE AS mean_class_size FROM cls
