SELECT lpep_pickup_datetime::DATE AS pickup_date, pulocationid AS pickup_location_id,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
       round(sum(fare_amount::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue,
       round(sum(coalesce(try_cast(tip_amount AS DECIMAL(24, 8)), 0)), 2)::DOUBLE AS total_tips
FROM ($bronze_trips)
GROUP BY ALL
