-- All columns of a relation named bronze, and the derived measures.
-- The casts through text round the shortest decimal form of a double.
SELECT *,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id,
       strftime(lpep_pickup_datetime, '%H:%M:%S') AS pickup_time,
       strftime(lpep_dropoff_datetime, '%H:%M:%S') AS dropoff_time,
       round((date_diff('second', pickup_datetime, dropoff_datetime) / 60)::VARCHAR::DECIMAL(38, 20), 0)::DOUBLE
           AS duration_min,
       round(try_cast((trip_distance * 1609.34::DOUBLE / 1000)::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE
           AS distance_km,
       round((distance_km / nullif(duration_min, 0) * 60)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
           AS average_speed_kph,
       round(try_cast(((total_amount - tip_amount) / nullif(distance_km, 0))::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE
           AS price_per_km,
       (hour(lpep_pickup_datetime) // 3 * 3)::INT AS pickup_time_bin
FROM bronze
