-- Violation flags for k=4, l=3.
WITH f AS (SELECT case_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color FROM case_records), s AS (SELECT case_id, location, birth_date, count(*) OVER w AS class_size, count(DISTINCT race_color) OVER w AS distinct_sensitive FROM f WINDOW w AS (PARTITION BY location, birth_date)) SELECT *, class_size < 4 AS below_k, distinct_sensitive < 3 AS below_l, class_size < 4 OR distinct_sensitive < 3 AS violates FROM s
