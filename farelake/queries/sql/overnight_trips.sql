SELECT lpep_pickup_datetime::DATE AS pickup_date, lpep_dropoff_datetime::DATE AS dropoff_date,
       count(*) AS trip_count, round(sum(fare_amount::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue
FROM ($bronze_trips)
WHERE pickup_date <> dropoff_date
GROUP BY ALL
