SELECT airport_id,
       (SELECT count(*) FROM trips_raw WHERE dolocationid = airport_id) AS raw_rows,
       count(dropoff_location_id) AS complete_rows,
       count(*) FILTER (duration_min >= 5) AS after_duration,
       count(*) FILTER (duration_min >= 5 AND fare_amount >= 5) AS after_fare,
       count(*) FILTER (duration_min >= 5 AND fare_amount >= 5 AND distance_km < 150) AS after_distance
FROM (SELECT unnest([1, 132, 138])::BIGINT AS airport_id)
LEFT JOIN ($silver_trips) ON dropoff_location_id = airport_id
GROUP BY airport_id
