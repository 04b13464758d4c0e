SELECT pickup_location_id AS pickup_id, count(*) AS trip_count,
       count(*) FILTER (dropoff_location_id = 1) AS to_1,
       count(*) FILTER (dropoff_location_id = 132) AS to_132,
       count(*) FILTER (dropoff_location_id = 138) AS to_138,
       100 * (to_1 + to_132 + to_138) / trip_count AS airport_trip_pct,
       100 * fsum(if(dropoff_location_id IN (1, 132, 138), fare_amount, 0)) / fsum(fare_amount) AS airport_revenue_pct
FROM ($plausible_trips)
WHERE pickup_location_id IS NOT NULL
GROUP BY pickup_location_id
