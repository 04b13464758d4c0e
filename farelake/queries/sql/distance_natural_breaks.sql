WITH amounts AS (SELECT 0 AS series, round(distance_km * 10)::BIGINT AS amount FROM ($plausible_trips))
SELECT class_no, min(amount) / 10 AS lower_km, max(amount) / 10 AS upper_km, sum(n)::BIGINT AS trip_count
FROM ($classes_of_amounts)
GROUP BY class_no
