-- Duplication per case.
SELECT case_id, count(*)::BIGINT AS rows, count(DISTINCT received_at)::BIGINT AS versions, (count(*) - count(DISTINCT received_at))::BIGINT AS exact_copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(DISTINCT (location, birth_date, race_color)) > 1 AS changed_qi FROM case_records GROUP BY case_id HAVING count(*) > 1
