-- Date hierarchy levels 0-3.
SELECT case_id, birth_date, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN birth_date ELSE '*' END END AS birth_date_l0, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date_l1, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date_l2, CASE WHEN birth_date IS NULL THEN '*' ELSE '*' END AS birth_date_l3 FROM case_records
