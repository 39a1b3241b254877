-- Shape-inferred levels.
WITH f AS (SELECT case_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date FROM case_records) SELECT case_id, location, birth_date, (CASE WHEN location = '*' THEN 3 WHEN NOT contains(location, '/') THEN 2 WHEN (len(string_split(location, '/')) - 1) = 2 THEN 0 WHEN (len(string_split(location, '/')) - 1) = 1 THEN 1 ELSE 2 END)::INTEGER AS location_level, (CASE WHEN birth_date = '*' THEN 3 WHEN NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 2 THEN 0 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 2 END)::INTEGER AS date_level FROM f
