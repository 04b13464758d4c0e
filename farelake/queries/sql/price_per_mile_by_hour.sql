SELECT hour_of_day, favg(fare_amount / trip_distance) AS avg_price_per_mile
FROM ($gold_trips)
WHERE trip_distance > 0 AND NOT isnan(trip_distance)
GROUP BY hour_of_day
