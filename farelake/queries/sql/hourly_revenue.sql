SELECT hour(lpep_pickup_datetime)::INT AS hour_of_day,
       favg(fare_amount) AS avg_fare, fsum(fare_amount) AS total_revenue,
       row_number() OVER (ORDER BY round(total_revenue, 2) DESC, hour_of_day)::INT AS revenue_rank
FROM ($bronze_trips)
GROUP BY hour_of_day
