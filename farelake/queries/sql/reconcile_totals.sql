SELECT vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, total_amount,
       round(try_cast(charged::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS grand_total,
       round(try_cast((charged - total_amount)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS difference
FROM (
    SELECT *, fare_amount + tolls_amount + extra + improvement_surcharge + tip_amount + mta_tax
              + congestion_surcharge + coalesce(nullif(ehail_fee, 'NaN'::DOUBLE), 0) AS charged
    FROM ($bronze_trips)
)
