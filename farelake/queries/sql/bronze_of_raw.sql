-- The complete rows of a relation named raw.
SELECT *
FROM raw
WHERE lpep_pickup_datetime IS NOT NULL
  AND lpep_dropoff_datetime IS NOT NULL
  AND NOT isnan(fare_amount)
  AND payment_type IS NOT NULL
  AND trip_type IS NOT NULL
  AND passenger_count IS NOT NULL
