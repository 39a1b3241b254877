-- Weighted precision of the k=2 full-domain release.
WITH g AS (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records), gs AS (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM g), kept AS (SELECT * FROM gs WHERE _c >= 2) SELECT (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS precision, count(*)::BIGINT AS kept_rows FROM kept
