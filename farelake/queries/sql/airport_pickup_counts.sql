SELECT dropoff_id AS airport_id, pickup_id, count(*) AS pickup_amount
FROM ($airport_trips)
WHERE pickup_id IS NOT NULL
GROUP BY ALL
