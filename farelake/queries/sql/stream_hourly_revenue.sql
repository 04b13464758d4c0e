SELECT hour(lpep_pickup_datetime)::INT AS hour_of_day,
       count(*) AS trip_count, favg(fare_amount) AS avg_fare, fsum(fare_amount) AS total_revenue
FROM ($complete_uploads)
GROUP BY ALL
