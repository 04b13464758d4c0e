SELECT time_bucket(INTERVAL 3 HOURS, lpep_pickup_datetime) AS window_start, pulocationid AS pickup_location_id,
       count(*) AS trip_count, round(sum(fare_amount::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue
FROM ($complete_uploads)
GROUP BY ALL
