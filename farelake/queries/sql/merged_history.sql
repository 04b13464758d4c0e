-- The rows that the timestamp merge keeps: those whose key no earlier source had.
FROM ($complete_history)
QUALIFY arrival = min(arrival) OVER (PARTITION BY lpep_pickup_datetime, lpep_dropoff_datetime)
