-- The silver rows of a relation named bronze.
SELECT vendorid, pickup_datetime, dropoff_datetime, pickup_time, dropoff_time, duration_min,
       pickup_location_id, dropoff_location_id, passenger_count, trip_distance, distance_km, average_speed_kph,
       fare_amount, price_per_km, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, trip_type, congestion_surcharge, pickup_time_bin
FROM ($measured_bronze)
