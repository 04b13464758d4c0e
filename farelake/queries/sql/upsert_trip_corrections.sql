SELECT * EXCLUDE (arrival)
FROM ($complete_history)
QUALIFY arrival = max(arrival) OVER (
    PARTITION BY vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid
)
