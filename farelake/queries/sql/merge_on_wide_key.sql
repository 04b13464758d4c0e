SELECT * EXCLUDE (arrival)
FROM ($complete_history)
QUALIFY upload_no = min(arrival) OVER (
    PARTITION BY vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid
)
