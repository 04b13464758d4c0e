SELECT row_number() OVER (
           ORDER BY lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid NULLS LAST, dolocationid NULLS LAST,
                    trip_distance NULLS LAST, fare_amount
       )::INT AS row_no,
       lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount
FROM ($bronze_trips)
QUALIFY row_no <= 5
