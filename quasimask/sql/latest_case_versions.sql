-- Latest version of each case.
SELECT case_id, name, national_id, location, birth_date, race_color, sex, test_result, outcome, symptoms, reporting_unit, notified_at, received_at FROM case_records QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC) = 1
