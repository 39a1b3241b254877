-- Identifiers masked.
SELECT case_id, '*' AS name, '*' AS national_id, location, birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records
