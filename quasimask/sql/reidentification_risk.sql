-- Records below k before anonymisation.
WITH s AS (SELECT count(*) AS c FROM case_records GROUP BY coalesce(location, ''), coalesce(birth_date, '')), ks AS (SELECT unnest([2, 4, 8]) AS k) SELECT k::INTEGER AS k, count(*) FILTER (WHERE c < k)::BIGINT AS classes_below, coalesce(sum(c) FILTER (WHERE c < k), 0)::BIGINT AS rows_below, sum(c)::BIGINT AS rows_total, coalesce(sum(c) FILTER (WHERE c < k) / sum(c), 0.0)::DOUBLE AS share_below FROM ks, s GROUP BY k
