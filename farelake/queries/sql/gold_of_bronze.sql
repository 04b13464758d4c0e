-- The gold rows of relations named bronze and lookup.
SELECT vendorid, pickup_datetime::DATE AS pickup_date, pickup_time, dropoff_time, duration_min,
       origin.zone AS pickup_location, pickup_location_id, dropoff_location_id, destination.zone AS dropoff_location,
       passenger_count, trip_distance, distance_km, average_speed_kph, fare_amount, price_per_km,
       tip_amount, total_amount, pickup_time_bin, hour(pickup_datetime)::INT AS hour_of_day
FROM ($silver_of_bronze)
LEFT JOIN lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN lookup AS destination ON destination.locationid = dropoff_location_id
