WITH amounts AS (SELECT airport_id AS series, pickup_amount AS amount FROM ($airport_zone_coverage))
SELECT series AS airport_id, class_no,
       min(amount) AS lower_bound, max(amount) AS upper_bound, sum(n)::BIGINT AS zone_count
FROM ($classes_of_amounts)
GROUP BY ALL
