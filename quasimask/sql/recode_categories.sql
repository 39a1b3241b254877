-- Category recoding.
SELECT case_id, race_color, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS category FROM case_records
