-- The airport analysis table of a relation named gold.
SELECT vendorid, pickup_date, pickup_time, dropoff_time, duration_min,
       pickup_location_id AS pickup_id, dropoff_location_id AS dropoff_id,
       passenger_count, trip_distance, distance_km, average_speed_kph, fare_amount, price_per_km,
       tip_amount, total_amount, pickup_time_bin, hour_of_day,
       origin.zone AS pickup_zone, origin.borough AS pickup_borough,
       destination.zone AS dropoff_zone, destination.borough AS dropoff_borough,
       format('[{}, {})', pickup_time_bin, pickup_time_bin + 3) AS pickup_time_bin2
FROM gold
LEFT JOIN zone_shapes AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_shapes AS destination ON destination.locationid = dropoff_location_id
WHERE dropoff_location_id IN (1, 132, 138) AND duration_min >= 5 AND fare_amount >= 5 AND distance_km < 150
