-- Missing values filled.
SELECT case_id, coalesce(location, '') AS location, coalesce(birth_date, '') AS birth_date, coalesce(race_color, 'Não informado') AS race_color FROM case_records
