-- Every record with its class size.
SELECT r.case_id, r.name, r.national_id, r.location, r.birth_date, r.race_color, r.sex, r.test_result, r.outcome, r.symptoms, r.reporting_unit, r.notified_at, r.received_at, s.class_size FROM case_records r LEFT JOIN (SELECT location, birth_date, count(*)::BIGINT AS class_size FROM case_records GROUP BY 1, 2) s ON r.location = s.location AND r.birth_date = s.birth_date
