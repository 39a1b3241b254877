-- Rows per raw sensitive value.
SELECT race_color, CASE WHEN race_color IN ('PARDA', 'BRANCA', 'PRETA', 'AMARELA', 'INDÍGENA') THEN race_color ELSE 'Sem informação' END AS category, count(*)::BIGINT AS rows FROM case_records GROUP BY race_color
