SELECT pulocationid AS pickup_id, dolocationid AS dropoff_id, count(*) AS trip_estimate
FROM ($bronze_trips)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
