-- Diversity histograms of the six local releases.
WITH p22_base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
p22_k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p22_base),
p22_k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p22_k0s),
p22_k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p22_k0),
p22_k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p22_k1s),
p22_k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p22_k1),
p22_k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p22_k2s),
p22_k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p22_k2),
p22_k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 2 THEN '*' ELSE birth_date END AS birth_date FROM p22_k3s),
p22_k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p22_k3),
p22_k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 2 THEN '*' ELSE birth_date END AS birth_date FROM p22_k4s),
p22_kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p22_k4),
p22_kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 2 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 2 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p22_kl0s),
p22_kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p22_kl0),
p22_kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 2 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 2 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p22_kl1s),
p22_kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p22_kl1),
p22_kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 2 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 2 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p22_kl2s),
p22_kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p22_kl2),
p22_kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 2 OR _d < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 2 OR _d < 2 THEN '*' ELSE birth_date END AS birth_date FROM p22_kl3s),
p22_kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p22_kl3),
p22_kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 2 OR _d < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 2 OR _d < 2 THEN '*' ELSE birth_date END AS birth_date FROM p22_kl4s),
p22_rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM p22_kl4),
p22_cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM p22_rel GROUP BY 1, 2),
p42_base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
p42_k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p42_base),
p42_k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p42_k0s),
p42_k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p42_k0),
p42_k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p42_k1s),
p42_k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p42_k1),
p42_k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p42_k2s),
p42_k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p42_k2),
p42_k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 THEN '*' ELSE birth_date END AS birth_date FROM p42_k3s),
p42_k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p42_k3),
p42_k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 THEN '*' ELSE birth_date END AS birth_date FROM p42_k4s),
p42_kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p42_k4),
p42_kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p42_kl0s),
p42_kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p42_kl0),
p42_kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p42_kl1s),
p42_kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p42_kl1),
p42_kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p42_kl2s),
p42_kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p42_kl2),
p42_kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 2 THEN '*' ELSE birth_date END AS birth_date FROM p42_kl3s),
p42_kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p42_kl3),
p42_kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 2 THEN '*' ELSE birth_date END AS birth_date FROM p42_kl4s),
p42_rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM p42_kl4),
p42_cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM p42_rel GROUP BY 1, 2),
p43_base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
p43_k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p43_base),
p43_k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p43_k0s),
p43_k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p43_k0),
p43_k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p43_k1s),
p43_k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p43_k1),
p43_k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p43_k2s),
p43_k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p43_k2),
p43_k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 THEN '*' ELSE birth_date END AS birth_date FROM p43_k3s),
p43_k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p43_k3),
p43_k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 THEN '*' ELSE birth_date END AS birth_date FROM p43_k4s),
p43_kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p43_k4),
p43_kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p43_kl0s),
p43_kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p43_kl0),
p43_kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p43_kl1s),
p43_kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p43_kl1),
p43_kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p43_kl2s),
p43_kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p43_kl2),
p43_kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM p43_kl3s),
p43_kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p43_kl3),
p43_kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 4 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM p43_kl4s),
p43_rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM p43_kl4),
p43_cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM p43_rel GROUP BY 1, 2),
p82_base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
p82_k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p82_base),
p82_k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p82_k0s),
p82_k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p82_k0),
p82_k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p82_k1s),
p82_k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p82_k1),
p82_k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p82_k2s),
p82_k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p82_k2),
p82_k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 THEN '*' ELSE birth_date END AS birth_date FROM p82_k3s),
p82_k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p82_k3),
p82_k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 THEN '*' ELSE birth_date END AS birth_date FROM p82_k4s),
p82_kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p82_k4),
p82_kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p82_kl0s),
p82_kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p82_kl0),
p82_kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p82_kl1s),
p82_kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p82_kl1),
p82_kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 2 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 2 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p82_kl2s),
p82_kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p82_kl2),
p82_kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 OR _d < 2 THEN '*' ELSE birth_date END AS birth_date FROM p82_kl3s),
p82_kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p82_kl3),
p82_kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 2 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 OR _d < 2 THEN '*' ELSE birth_date END AS birth_date FROM p82_kl4s),
p82_rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM p82_kl4),
p82_cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM p82_rel GROUP BY 1, 2),
p83_base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
p83_k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p83_base),
p83_k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p83_k0s),
p83_k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p83_k0),
p83_k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p83_k1s),
p83_k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p83_k1),
p83_k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p83_k2s),
p83_k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p83_k2),
p83_k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 THEN '*' ELSE birth_date END AS birth_date FROM p83_k3s),
p83_k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p83_k3),
p83_k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 THEN '*' ELSE birth_date END AS birth_date FROM p83_k4s),
p83_kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p83_k4),
p83_kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p83_kl0s),
p83_kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p83_kl0),
p83_kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p83_kl1s),
p83_kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p83_kl1),
p83_kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 3 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 3 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p83_kl2s),
p83_kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p83_kl2),
p83_kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM p83_kl3s),
p83_kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p83_kl3),
p83_kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 3 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 OR _d < 3 THEN '*' ELSE birth_date END AS birth_date FROM p83_kl4s),
p83_rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM p83_kl4),
p83_cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM p83_rel GROUP BY 1, 2),
p84_base AS (SELECT case_id, '*' AS name, '*' AS national_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, location AS _raw_loc, birth_date AS _raw_date, national_id AS _raw_id FROM case_records),
p84_k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p84_base),
p84_k0 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p84_k0s),
p84_k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p84_k0),
p84_k1 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p84_k1s),
p84_k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p84_k1),
p84_k2 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p84_k2s),
p84_k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p84_k2),
p84_k3 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 THEN '*' ELSE birth_date END AS birth_date FROM p84_k3s),
p84_k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM p84_k3),
p84_k4 AS (SELECT * EXCLUDE (location, birth_date, _c), CASE WHEN _c < 8 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 THEN '*' ELSE birth_date END AS birth_date FROM p84_k4s),
p84_kl0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p84_k4),
p84_kl0 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE split_part(location, '/', 1) || '/' || split_part(location, '/', 2) || '/' || split_part(location, '/', 3) END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END ELSE birth_date END AS birth_date FROM p84_kl0s),
p84_kl1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p84_kl0),
p84_kl1 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 2) <> '' AND split_part(location, '/', 3) <> '' THEN split_part(location, '/', 2) || '/' || split_part(location, '/', 3) WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p84_kl1s),
p84_kl2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p84_kl1),
p84_kl2 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 4 THEN CASE WHEN location IS NULL THEN '*' ELSE CASE WHEN split_part(location, '/', 3) <> '' THEN split_part(location, '/', 3) ELSE '*' END END ELSE location END AS location, CASE WHEN _c < 8 OR _d < 4 THEN CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END ELSE birth_date END AS birth_date FROM p84_kl2s),
p84_kl3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p84_kl2),
p84_kl3 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 OR _d < 4 THEN '*' ELSE birth_date END AS birth_date FROM p84_kl3s),
p84_kl4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS _d FROM p84_kl3),
p84_kl4 AS (SELECT * EXCLUDE (location, birth_date, _c, _d), CASE WHEN _c < 8 OR _d < 4 THEN '*' ELSE location END AS location, CASE WHEN _c < 8 OR _d < 4 THEN '*' ELSE birth_date END AS birth_date FROM p84_kl4s),
p84_rel AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size, count(DISTINCT race_color) OVER (PARTITION BY location, birth_date) AS distinct_sensitive FROM p84_kl4),
p84_cls AS (SELECT location, birth_date, count(*)::BIGINT AS class_size, count(DISTINCT race_color)::BIGINT AS distinct_sensitive FROM p84_rel GROUP BY 1, 2)
SELECT 2 AS k, 2 AS l, b::BIGINT AS bin, (SELECT count(*) FROM p22_cls WHERE distinct_sensitive = b)::BIGINT AS classes FROM range(1, (SELECT coalesce(max(distinct_sensitive), 1) FROM p22_cls) + 1) t(b)
UNION ALL
SELECT 4 AS k, 2 AS l, b::BIGINT AS bin, (SELECT count(*) FROM p42_cls WHERE distinct_sensitive = b)::BIGINT AS classes FROM range(1, (SELECT coalesce(max(distinct_sensitive), 1) FROM p42_cls) + 1) t(b)
UNION ALL
SELECT 4 AS k, 3 AS l, b::BIGINT AS bin, (SELECT count(*) FROM p43_cls WHERE distinct_sensitive = b)::BIGINT AS classes FROM range(1, (SELECT coalesce(max(distinct_sensitive), 1) FROM p43_cls) + 1) t(b)
UNION ALL
SELECT 8 AS k, 2 AS l, b::BIGINT AS bin, (SELECT count(*) FROM p82_cls WHERE distinct_sensitive = b)::BIGINT AS classes FROM range(1, (SELECT coalesce(max(distinct_sensitive), 1) FROM p82_cls) + 1) t(b)
UNION ALL
SELECT 8 AS k, 3 AS l, b::BIGINT AS bin, (SELECT count(*) FROM p83_cls WHERE distinct_sensitive = b)::BIGINT AS classes FROM range(1, (SELECT coalesce(max(distinct_sensitive), 1) FROM p83_cls) + 1) t(b)
UNION ALL
SELECT 8 AS k, 4 AS l, b::BIGINT AS bin, (SELECT count(*) FROM p84_cls WHERE distinct_sensitive = b)::BIGINT AS classes FROM range(1, (SELECT coalesce(max(distinct_sensitive), 1) FROM p84_cls) + 1) t(b)
