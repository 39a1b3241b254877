-- Records in (location, birth_date, race_color) classes of at least 2.
SELECT case_id, name, national_id, location, birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM (SELECT *, count(*) OVER (PARTITION BY location, birth_date, race_color) AS _c FROM case_records WHERE location IS NOT NULL AND birth_date IS NOT NULL AND race_color IS NOT NULL) WHERE _c >= 2
