WITH persons AS (
  SELECT c.birth_date, c.location, epoch_us(c.notified_at) // 86400000000 AS notified_day, c.sex,
    c.reporting_unit.unit_code AS unit_code, coalesce('person ' || p.person_id, 'case ' || c.case_id) AS person
  FROM case_records c LEFT JOIN case_people p USING (case_id)
), classes AS (
  SELECT grouping(birth_date) AS no_birth_date, grouping(location) AS no_location, grouping(notified_day) AS no_day,
    grouping(sex) AS no_sex, grouping(unit_code) AS no_unit, count(*) AS n, count(DISTINCT person) AS people
  FROM persons GROUP BY CUBE (birth_date, location, notified_day, sex, unit_code)
)
SELECT
  concat_ws(',', CASE WHEN no_birth_date = 0 THEN 'birth_date' END, CASE WHEN no_location = 0 THEN 'location' END,
    CASE WHEN no_day = 0 THEN 'notified_day' END, CASE WHEN no_sex = 0 THEN 'sex' END, CASE WHEN no_unit = 0 THEN 'unit_code' END) AS columns,
  CAST(5 - no_birth_date - no_location - no_day - no_sex - no_unit AS INTEGER) AS column_count,
  count(*) AS classes,
  CAST(coalesce(sum(n) FILTER (WHERE people < 4), 0) AS BIGINT) AS rows_at_risk,
  CAST(coalesce(sum(n) FILTER (WHERE people < 4), 0) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS share_at_risk
FROM classes
WHERE no_birth_date + no_location + no_day + no_sex + no_unit < 5
GROUP BY no_birth_date, no_location, no_day, no_sex, no_unit
