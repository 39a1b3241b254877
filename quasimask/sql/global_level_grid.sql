-- Every level pair and k of the full-domain release.
SELECT 2 AS k, 0 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 0 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 0 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 0 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 0 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 0 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 0 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 0 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 0 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE location END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 1 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 1 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 1 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 1 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 1 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 1 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 1 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 1 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 1 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE CASE WHEN contains(location, '/') THEN split_part(location, '/', 2) || '/CE' ELSE 'CE' END END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 2 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 2 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 2 AS location_level, 0 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE birth_date END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 2 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 2 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 2 AS location_level, 1 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 2) || '/' || split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
UNION ALL
SELECT 2 AS k, 2 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 2)
UNION ALL
SELECT 4 AS k, 2 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 4)
UNION ALL
SELECT 8 AS k, 2 AS location_level, 2 AS date_level, count(*)::BIGINT AS rows_kept, count(DISTINCT (location, birth_date, race_color))::BIGINT AS classes, (1 - sum((CASE WHEN location = 'CE' THEN 2 WHEN suffix(location, '/CE') THEN 1 ELSE 0 END) / 3 + (CASE WHEN length(birth_date) = 4 AND NOT contains(birth_date, '/') THEN 2 WHEN (len(string_split(birth_date, '/')) - 1) = 1 THEN 1 ELSE 0 END) / 3 + (CASE WHEN race_color = 'Sem informação' THEN 1 ELSE 0 END) / 2) / (count(*) * 3))::DOUBLE AS weighted_precision FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM (SELECT case_id, '*' AS name, '*' AS national_id, CASE WHEN location IS NULL THEN 'CE' ELSE 'CE' END AS location, CASE WHEN birth_date IS NULL THEN '*' ELSE CASE WHEN (len(string_split(birth_date, '/')) - 1) >= 2 THEN split_part(birth_date, '/', 3) ELSE '*' END END AS birth_date, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records)) WHERE _c >= 8)
