-- k=4 by local recoding from original values, all five rounds, row by row.
WITH base AS (SELECT * REPLACE (coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date), coalesce(location, '') AS _orig_loc, coalesce(birth_date, '') AS _orig_date, 0 AS _lvl FROM case_records),
k0s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM base),
k0l AS (SELECT * EXCLUDE (location, birth_date, _c, _lvl), CASE WHEN _c < 4 THEN greatest(_lvl, 0) ELSE _lvl END AS _lvl, (_c < 4) AS _hit, location AS _cur_loc, birth_date AS _cur_date FROM k0s),
k0 AS (SELECT * EXCLUDE (_hit, _cur_loc, _cur_date), CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE split_part(_orig_loc, '/', 1) || '/' || split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) END WHEN 1 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 2) <> '' AND split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END WHEN 2 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END ELSE '*' END ELSE _cur_loc END AS location, CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN _orig_date ELSE '*' END WHEN 1 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 2) || '/' || split_part(_orig_date, '/', 3) ELSE '*' END WHEN 2 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 3) ELSE '*' END ELSE '*' END ELSE _cur_date END AS birth_date FROM k0l),
k1s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k0),
k1l AS (SELECT * EXCLUDE (location, birth_date, _c, _lvl), CASE WHEN _c < 4 THEN greatest(_lvl, 1) ELSE _lvl END AS _lvl, (_c < 4) AS _hit, location AS _cur_loc, birth_date AS _cur_date FROM k1s),
k1 AS (SELECT * EXCLUDE (_hit, _cur_loc, _cur_date), CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE split_part(_orig_loc, '/', 1) || '/' || split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) END WHEN 1 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 2) <> '' AND split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END WHEN 2 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END ELSE '*' END ELSE _cur_loc END AS location, CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN _orig_date ELSE '*' END WHEN 1 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 2) || '/' || split_part(_orig_date, '/', 3) ELSE '*' END WHEN 2 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 3) ELSE '*' END ELSE '*' END ELSE _cur_date END AS birth_date FROM k1l),
k2s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k1),
k2l AS (SELECT * EXCLUDE (location, birth_date, _c, _lvl), CASE WHEN _c < 4 THEN greatest(_lvl, 2) ELSE _lvl END AS _lvl, (_c < 4) AS _hit, location AS _cur_loc, birth_date AS _cur_date FROM k2s),
k2 AS (SELECT * EXCLUDE (_hit, _cur_loc, _cur_date), CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE split_part(_orig_loc, '/', 1) || '/' || split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) END WHEN 1 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 2) <> '' AND split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END WHEN 2 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END ELSE '*' END ELSE _cur_loc END AS location, CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN _orig_date ELSE '*' END WHEN 1 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 2) || '/' || split_part(_orig_date, '/', 3) ELSE '*' END WHEN 2 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 3) ELSE '*' END ELSE '*' END ELSE _cur_date END AS birth_date FROM k2l),
k3s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k2),
k3l AS (SELECT * EXCLUDE (location, birth_date, _c, _lvl), CASE WHEN _c < 4 THEN greatest(_lvl, 3) ELSE _lvl END AS _lvl, (_c < 4) AS _hit, location AS _cur_loc, birth_date AS _cur_date FROM k3s),
k3 AS (SELECT * EXCLUDE (_hit, _cur_loc, _cur_date), CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE split_part(_orig_loc, '/', 1) || '/' || split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) END WHEN 1 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 2) <> '' AND split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END WHEN 2 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END ELSE '*' END ELSE _cur_loc END AS location, CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN _orig_date ELSE '*' END WHEN 1 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 2) || '/' || split_part(_orig_date, '/', 3) ELSE '*' END WHEN 2 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 3) ELSE '*' END ELSE '*' END ELSE _cur_date END AS birth_date FROM k3l),
k4s AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS _c FROM k3),
k4l AS (SELECT * EXCLUDE (location, birth_date, _c, _lvl), CASE WHEN _c < 4 THEN greatest(_lvl, 4) ELSE _lvl END AS _lvl, (_c < 4) AS _hit, location AS _cur_loc, birth_date AS _cur_date FROM k4s),
k4 AS (SELECT * EXCLUDE (_hit, _cur_loc, _cur_date), CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE split_part(_orig_loc, '/', 1) || '/' || split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) END WHEN 1 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 2) <> '' AND split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 2) || '/' || split_part(_orig_loc, '/', 3) WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END WHEN 2 THEN CASE WHEN _orig_loc IS NULL THEN '*' ELSE CASE WHEN split_part(_orig_loc, '/', 3) <> '' THEN split_part(_orig_loc, '/', 3) ELSE '*' END END ELSE '*' END ELSE _cur_loc END AS location, CASE WHEN _hit THEN CASE _lvl WHEN 0 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN _orig_date ELSE '*' END WHEN 1 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 2) || '/' || split_part(_orig_date, '/', 3) ELSE '*' END WHEN 2 THEN CASE WHEN (len(string_split(_orig_date, '/')) - 1) = 2 THEN split_part(_orig_date, '/', 3) ELSE '*' END ELSE '*' END ELSE _cur_date END AS birth_date FROM k4l),
fin AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date) AS class_size FROM k4)
SELECT case_id, name, national_id, location, birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at, class_size::BIGINT AS class_size FROM fin
