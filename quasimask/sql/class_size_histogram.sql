-- Class-size histogram before anonymisation.
WITH s AS (SELECT count(*) AS c FROM case_records GROUP BY coalesce(location, ''), coalesce(birth_date, '')) SELECT c::BIGINT AS class_size, count(*)::BIGINT AS classes, (c * count(*))::BIGINT AS rows FROM s GROUP BY c
