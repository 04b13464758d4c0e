SELECT dropoff_location_id AS airport_id, pickup_location_id AS pickup_id, pickup_time_bin, count(*) AS trip_count,
       quantile_cont(duration_min, 0.5) AS median_duration_min, quantile_cont(duration_min, 0.9) AS p90_duration_min,
       quantile_cont(fare_amount, 0.5) AS median_fare
FROM ($plausible_trips)
WHERE dropoff_location_id IN (1, 132, 138) AND pickup_location_id IS NOT NULL
GROUP BY ALL
