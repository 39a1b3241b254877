-- Full-domain generalisation at levels (1, 1).
SELECT case_id, name, national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records
