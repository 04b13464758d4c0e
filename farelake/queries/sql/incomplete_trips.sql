SELECT concat_ws(',',
           if(lpep_pickup_datetime IS NULL, 'lpep_pickup_datetime', NULL),
           if(lpep_dropoff_datetime IS NULL, 'lpep_dropoff_datetime', NULL),
           if(fare_amount IS NULL OR isnan(fare_amount), 'fare_amount', NULL),
           if(payment_type IS NULL, 'payment_type', NULL),
           if(trip_type IS NULL, 'trip_type', NULL),
           if(passenger_count IS NULL, 'passenger_count', NULL)
       ) AS missing_columns,
       * REPLACE (if(isnan(fare_amount), NULL, fare_amount) AS fare_amount)
FROM trips_raw
WHERE missing_columns <> ''
