-- Rows per (location, birth_date) class.
SELECT location, birth_date, count(*)::BIGINT AS class_size FROM case_records WHERE location IS NOT NULL AND birth_date IS NOT NULL GROUP BY location, birth_date
