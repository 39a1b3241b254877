-- Every filled record with class size and distinct sensitive count.
WITH f AS (SELECT case_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color FROM case_records) SELECT case_id, location, birth_date, race_color, count(*) OVER w AS class_size, count(DISTINCT race_color) OVER w AS distinct_sensitive FROM f WINDOW w AS (PARTITION BY location, birth_date)
