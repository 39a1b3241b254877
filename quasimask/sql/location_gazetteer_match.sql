-- Gazetteer matches per city.
WITH g AS (SELECT district || '/' || city || '/' || state AS path, city, state FROM localities), m AS (SELECT r.location, g.city, g.state FROM case_records r LEFT JOIN g ON r.location = g.path) SELECT c.city, c.state, (SELECT count(*) FROM m WHERE m.city = c.city AND m.state = c.state)::BIGINT AS matched_rows, 0::BIGINT AS unmatched_rows FROM (SELECT DISTINCT city, state FROM localities) c UNION ALL SELECT NULL, NULL, 0::BIGINT, count(*)::BIGINT FROM m WHERE m.city IS NULL
