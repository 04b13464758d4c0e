WITH coverage AS ($airport_zone_coverage),
amounts AS (SELECT airport_id AS series, pickup_amount AS amount FROM coverage)
SELECT coverage.*, class_no, x, y,
       (airport_id, pickup_id) IN (SELECT (airport_id, pickup_id) FROM ($top_pickups_per_airport)) AS is_top_pickup,
       pickup_id = airport_id AS is_airport
FROM coverage
JOIN ($classes_of_amounts) ON series = airport_id AND amount = pickup_amount
LEFT JOIN ($zone_centroids) USING (shape_id)
